WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY symbol ORDER BY price_timestamp)
            - row_number() OVER (PARTITION BY symbol, trend_signal ORDER BY price_timestamp) AS run
    FROM {{priced_signals}}
), runs AS (
    SELECT symbol, min(price_timestamp) AS start_time, max(price_timestamp) AS end_time,
        trend_signal, count(*) AS n_rows, arg_min(price_usd, price_timestamp) AS entry
    FROM numbered
    GROUP BY symbol, trend_signal, run
)
SELECT * EXCLUDE (entry),
    lead(entry) OVER (PARTITION BY symbol ORDER BY start_time) / entry - 1 AS run_return
FROM runs
