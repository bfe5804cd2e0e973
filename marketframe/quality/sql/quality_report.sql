WITH candles AS {{clean_candles}},
prices AS {{price_history}},
keyed(model, column_name, value) AS (
    SELECT 'stg_fx_rates', 'fx_date', fx_date::VARCHAR FROM {{clean_fx_rates}}
    UNION ALL SELECT 'fct_fx_rates', 'fx_date', fx_date::VARCHAR FROM {{fx_history}}
    UNION ALL SELECT 'stg_coins', 'symbol', symbol FROM {{clean_assets}}
    UNION ALL SELECT 'dim_coins', 'symbol', symbol FROM {{asset_dimension}}
), keys(model, column_name) AS (
    VALUES ('stg_fx_rates', 'fx_date'), ('fct_fx_rates', 'fx_date'),
        ('stg_coins', 'symbol'), ('dim_coins', 'symbol')
), counted AS (
    SELECT model, column_name, value, count(*) AS n FROM keyed GROUP BY ALL
), outcomes(model, rule, column_name, failures) AS (
    SELECT model, 'not_null', column_name, coalesce(max(n) FILTER (value IS NULL), 0)
    FROM keys LEFT JOIN counted USING (model, column_name) GROUP BY model, column_name
    UNION ALL
    SELECT model, 'unique', column_name, count(value) FILTER (n > 1)
    FROM keys LEFT JOIN counted USING (model, column_name) GROUP BY model, column_name
    UNION ALL
    SELECT 'stg_crypto_prices', 'not_null', unnest(['symbol', 'price_timestamp', 'price_usd']),
        count(*) - unnest([count(symbol), count(price_timestamp), count(price_usd)])
    FROM candles
    UNION ALL
    SELECT 'fct_price_history', 'not_null', 'price_timestamp', count(*) - count(price_timestamp)
    FROM prices
    UNION ALL
    SELECT 'fct_price_history', 'unique', 'symbol-price_timestamp', count(key)
    FROM (SELECT symbol || price_timestamp AS key FROM prices GROUP BY key HAVING count(*) > 1)
)
SELECT *, failures = 0 AS passed FROM outcomes
