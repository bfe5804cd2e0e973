WITH RECURSIVE closes AS MATERIALIZED (
    SELECT symbol, price_timestamp, price_usd,
        row_number() OVER (PARTITION BY symbol ORDER BY price_timestamp) AS n
    FROM {{valid_candles}}
), smoothed(symbol, n, fast, slow, line) AS (
    SELECT symbol, n, price_usd, price_usd, 0::DOUBLE FROM closes WHERE n = 1
    UNION ALL
    SELECT c.symbol, c.n,
        fast + (price_usd - fast) * 2 / 13 AS next_fast,
        slow + (price_usd - slow) * 2 / 27 AS next_slow,
        line + (next_fast - next_slow - line) * 2 / 10
    FROM smoothed s
    JOIN closes c ON c.symbol = s.symbol AND c.n = s.n + 1
)
SELECT symbol, price_timestamp, fast AS ema_12, slow AS ema_26,
    if(abs(fast - slow) < 1e-8 * price_usd, 0, fast - slow) AS macd,
    if(abs(line) < 1e-8 * price_usd, 0, line) AS macd_signal
FROM closes
JOIN smoothed USING (symbol, n)
