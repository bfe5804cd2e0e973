WITH signals AS {{priced_signals}},
outcomes AS (
    SELECT s.symbol, s.trend_signal, s.zone, later.price_usd / s.price_usd - 1 AS outcome
    FROM signals s
    JOIN signals later
        ON later.symbol = s.symbol AND later.price_timestamp = s.price_timestamp + INTERVAL 24 HOURS
)
SELECT trend_signal, zone, count(*) AS n_rows, count(DISTINCT symbol) AS n_symbols,
    avg(outcome) AS mean_return, median(outcome) AS median_return,
    avg((outcome > 0)::INTEGER) AS share_up
FROM outcomes
GROUP BY trend_signal, zone
