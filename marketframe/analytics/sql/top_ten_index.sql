WITH members AS {{top_tradable}},
hours AS (
    SELECT price_timestamp, count(*) AS n_members, avg(growth - 1) AS index_return
    FROM {{hourly_returns}} hourly
    JOIN members ON members.pair_symbol = hourly.symbol
    WHERE run_at = (SELECT max(m.run_at) FROM members m WHERE m.run_at <= price_timestamp)
    GROUP BY price_timestamp
)
SELECT *, 100 * exp(sum(ln(1 + index_return)) OVER (ORDER BY price_timestamp)) AS index_level
FROM hours
