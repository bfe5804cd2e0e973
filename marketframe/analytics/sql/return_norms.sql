SELECT symbol, sqrt(sum(log_return * log_return)) AS norm
FROM {{hourly_returns}}
GROUP BY symbol
HAVING count(*) >= 168 AND norm > 0
