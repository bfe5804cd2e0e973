WITH changes AS (
    SELECT *,
        price_usd - max(price_usd) OVER (
            PARTITION BY symbol ORDER BY price_timestamp
            RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
        ) AS change
    FROM {{valid_candles}}
)
SELECT symbol, price_timestamp, price_usd,
    count(*) OVER days AS n_hours,
    avg(price_usd) OVER days AS moving_avg_7d_usd,
    if(
        min(change) OVER hours < 0,
        100 * sum(greatest(change, 0)) OVER hours / sum(abs(change)) OVER hours,
        100
    ) AS rsi_14h
FROM changes
WINDOW days AS (PARTITION BY symbol ORDER BY price_timestamp RANGE INTERVAL 167 HOURS PRECEDING),
    hours AS (PARTITION BY symbol ORDER BY price_timestamp RANGE INTERVAL 13 HOURS PRECEDING)
