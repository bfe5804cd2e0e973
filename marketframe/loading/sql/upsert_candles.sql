WITH batch AS (SELECT * EXCLUDE (fetched_at, reply_id) FROM {{newest_sent_candles}})
FROM batch
UNION ALL
FROM raw_klines ANTI JOIN batch USING (symbol, open_time)
