SELECT * REPLACE (nullif(symbol, '') AS symbol, nullif(coin_name, '') AS coin_name)
FROM {{price_history}}
