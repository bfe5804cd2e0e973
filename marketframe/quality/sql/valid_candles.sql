SELECT * EXCLUDE (close_time)
FROM {{clean_candles}}
WHERE symbol IS NOT NULL
    AND price_timestamp = date_trunc('hour', price_timestamp)
    AND low_price > 0
    AND open_price BETWEEN low_price AND high_price
    AND price_usd BETWEEN low_price AND high_price
    AND volume_crypto >= 0
