SELECT symbol,
    lag(price_timestamp) OVER series + INTERVAL 1 HOUR AS gap_start,
    price_timestamp - INTERVAL 1 HOUR AS gap_end,
    date_diff('hour', gap_start, price_timestamp) AS missing_hours,
    lag(price_usd) OVER series AS price_before,
    price_usd AS price_after
FROM {{valid_candles}}
WINDOW series AS (PARTITION BY symbol ORDER BY price_timestamp)
QUALIFY missing_hours > 0
