SELECT date_trunc('hour', trade_time) AS hour_start, count(*) AS n_trades,
    avg((delay <= INTERVAL 1 MINUTE)::INTEGER) AS within_minute,
    avg((delay <= INTERVAL 1 HOUR)::INTEGER) AS within_hour,
    avg((delay <= INTERVAL 1 DAY)::INTEGER) AS within_day,
    max(epoch(delay)) AS max_delay_seconds
FROM (SELECT DISTINCT *, received_at - trade_time AS delay FROM trade_ticks)
GROUP BY hour_start
