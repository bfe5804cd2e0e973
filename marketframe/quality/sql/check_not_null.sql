WITH candles AS (SELECT symbol, price_timestamp, price_usd, close_time FROM {{clean_candles}})
SELECT 'symbol' AS column_name, * FROM candles WHERE symbol IS NULL
UNION ALL
SELECT 'price_timestamp', * FROM candles WHERE price_timestamp IS NULL
UNION ALL
SELECT 'price_usd', * FROM candles WHERE price_usd IS NULL
