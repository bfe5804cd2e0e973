SELECT symbol, run_no, count(*) AS n_rows,
    min(open_time) AS first_open_time, max(open_time) AS last_open_time
FROM {{candle_backlog}}
GROUP BY symbol, run_no
