SELECT DISTINCT trade_id, symbol, trade_time, price, low_price, high_price,
    if(price < low_price, 'below', 'above') AS side
FROM trade_ticks
JOIN {{valid_candles}} USING (symbol)
WHERE price_timestamp = date_trunc('hour', trade_time)
    AND price > 0 AND quantity > 0
    AND price NOT BETWEEN low_price AND high_price
