WITH candles AS {{valid_candles}}
SELECT now.symbol, now.price_timestamp, now.price_usd / earlier.price_usd AS growth,
    ln(growth) AS log_return
FROM candles now
JOIN candles earlier
    ON earlier.symbol = now.symbol
    AND earlier.price_timestamp = now.price_timestamp - INTERVAL 1 HOUR
