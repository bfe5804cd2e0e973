SELECT symbol, open_time,
    first(price ORDER BY trade_time, trade_id) AS open,
    max(price) AS high,
    min(price) AS low,
    last(price ORDER BY trade_time, trade_id) AS close,
    sum(quantity) AS volume,
    open_time + INTERVAL 3599999 MILLISECONDS AS close_time,
    sum(price * quantity) AS quote_volume,
    count(*) AS n_trades
FROM (SELECT DISTINCT *, date_trunc('hour', trade_time) AS open_time FROM trade_ticks)
WHERE price > 0 AND quantity > 0
GROUP BY symbol, open_time
