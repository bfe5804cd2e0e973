SELECT symbol,
    time_bucket(INTERVAL 15 MINUTES, trade_time) - to_minutes(15 * quarters_back) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS n_trades, sum(quantity) AS volume, sum(price * quantity) / volume AS vwap
FROM (SELECT DISTINCT *, unnest([0, 1, 2, 3]) AS quarters_back FROM trade_ticks)
WHERE price > 0 AND quantity > 0
GROUP BY symbol, window_start
