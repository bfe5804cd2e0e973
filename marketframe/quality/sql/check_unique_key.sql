SELECT symbol, open_time, count(*) AS n_rows, count(DISTINCT raw_klines) AS n_versions
FROM raw_klines
WHERE symbol IS NOT NULL AND open_time IS NOT NULL
GROUP BY symbol, open_time
HAVING n_rows > 1
