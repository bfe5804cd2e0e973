FROM raw_klines
UNION ALL
SELECT * EXCLUDE (run_no) FROM {{candle_backlog}} WHERE run_no = 1
