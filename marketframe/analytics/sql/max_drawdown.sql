WITH tracked AS (
    SELECT *, max(price_usd) OVER (PARTITION BY symbol ORDER BY price_timestamp) AS peak,
        1 - price_usd / peak AS drawdown
    FROM {{valid_candles}}
), worst AS (
    SELECT DISTINCT ON (symbol) * FROM tracked ORDER BY drawdown DESC, price_timestamp
)
SELECT symbol, worst.drawdown AS max_drawdown,
    min(t.price_timestamp) FILTER (t.price_usd = worst.peak AND worst.drawdown > 0) AS peak_time,
    min(worst.price_timestamp) FILTER (worst.drawdown > 0) AS trough_time,
    min(t.price_timestamp) FILTER (
        t.price_timestamp > worst.price_timestamp AND t.price_usd >= worst.peak
        AND worst.drawdown > 0
    ) AS recovery_time
FROM worst
JOIN tracked t USING (symbol)
GROUP BY symbol, worst.drawdown
