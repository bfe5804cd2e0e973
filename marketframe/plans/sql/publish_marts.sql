WITH sizes(grain, n_rows) AS (
    SELECT 'candle', count(*) FROM (SELECT DISTINCT symbol, open_time FROM raw_klines)
    UNION ALL SELECT 'day', count(*) FROM (SELECT DISTINCT date FROM raw_fx_rates)
    UNION ALL SELECT 'asset', count(*) FROM target_coins
), models(model, schema_name, kind, grain, n_columns) AS (
    VALUES ('stg_crypto_prices', 'staging', 'view', 'candle', 8),
        ('stg_fx_rates', 'staging', 'view', 'day', 3),
        ('stg_coins', 'staging', 'view', 'asset', 5),
        ('int_hourly_prices_converted', 'staging', 'view', 'candle', 11),
        ('dim_coins', 'analytics', 'table', 'asset', 5),
        ('fct_fx_rates', 'analytics', 'table', 'day', 3),
        ('fct_price_history', 'analytics', 'table', 'candle', 13),
        ('fct_crypto_signals', 'analytics', 'table', 'candle', 11)
)
SELECT model, schema_name, kind, n_rows, n_columns FROM models JOIN sizes USING (grain)
