WITH flat AS (
    SELECT *,
        (price_timestamp - INTERVAL 1 HOUR, price_usd) IS DISTINCT FROM
            lag((price_timestamp, price_usd)) OVER (PARTITION BY symbol ORDER BY price_timestamp)
            AS is_start
    FROM {{valid_candles}}
    WHERE high_price = low_price
), started AS (
    SELECT *,
        max(price_timestamp) FILTER (is_start) OVER (PARTITION BY symbol ORDER BY price_timestamp)
            AS start_time
    FROM flat
)
SELECT symbol, price_usd, start_time, max(price_timestamp) AS end_time, count(*) AS n_hours,
    sum(volume_crypto) AS volume_crypto
FROM started
GROUP BY symbol, price_usd, start_time
HAVING n_hours >= 6
