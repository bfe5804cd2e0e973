-- Brute force over every two series; the search may miss a few of these.
WITH scaled AS (
    SELECT symbol, price_timestamp, log_return / norm AS unit
    FROM {{hourly_returns}}
    JOIN {{return_norms}} USING (symbol)
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, sum(a.unit * b.unit) AS similarity
FROM scaled a
JOIN scaled b ON a.price_timestamp = b.price_timestamp AND a.symbol < b.symbol
GROUP BY symbol_a, symbol_b
HAVING similarity >= 0.9
