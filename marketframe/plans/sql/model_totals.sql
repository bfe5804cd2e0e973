SELECT 'stg_crypto_prices' AS model, 'staging' AS schema_name, 'view' AS kind, count(*) AS n_rows,
    sum(price_usd) AS value_sum FROM {{clean_candles}}
UNION ALL SELECT 'stg_fx_rates', 'staging', 'view', count(*), sum(usd_ngn_rate)
    FROM {{clean_fx_rates}}
UNION ALL SELECT 'stg_coins', 'staging', 'view', count(*), sum(market_cap_rank)
    FROM {{clean_assets}}
UNION ALL SELECT 'int_hourly_prices_converted', 'staging', 'view', count(*), sum(price_ngn)
    FROM {{converted_prices}}
UNION ALL SELECT 'dim_coins', 'analytics', 'table', count(*), sum(market_cap_rank)
    FROM {{asset_dimension}}
UNION ALL SELECT 'fct_fx_rates', 'analytics', 'table', count(*), sum(usd_ngn_rate)
    FROM {{fx_history}}
UNION ALL SELECT 'fct_price_history', 'analytics', 'table', count(*), sum(close_ngn)
    FROM {{price_history}}
UNION ALL SELECT 'fct_crypto_signals', 'analytics', 'table', count(*), sum(moving_avg_7d_usd)
    FROM {{market_signals}}
