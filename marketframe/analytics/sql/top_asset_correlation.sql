WITH hourly AS (
    FROM {{hourly_returns}}
    WHERE symbol IN (
        SELECT pair_symbol FROM target_coins WHERE rank IS NOT NULL
        ORDER BY rank, pair_symbol LIMIT 25
    )
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_hours,
    nullif(corr(a.log_return, b.log_return), 'NaN') AS correlation
FROM hourly a
JOIN hourly b ON a.price_timestamp = b.price_timestamp AND a.symbol < b.symbol
GROUP BY symbol_a, symbol_b
HAVING n_hours >= 24
