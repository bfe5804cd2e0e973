WITH hourly AS {{hourly_returns}},
market AS (
    SELECT price_timestamp, log_return AS market_return
    FROM hourly
    WHERE symbol = (
        SELECT pair_symbol FROM target_coins WHERE rank IS NOT NULL
        ORDER BY rank, pair_symbol LIMIT 1
    )
)
SELECT symbol, count(*) AS n_hours,
    nullif(regr_slope(log_return, market_return), 'NaN') AS beta,
    nullif(corr(log_return, market_return), 'NaN') AS correlation
FROM hourly
JOIN market USING (price_timestamp)
GROUP BY symbol
HAVING n_hours >= 24
