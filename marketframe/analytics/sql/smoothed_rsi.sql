WITH RECURSIVE moves AS MATERIALIZED (
    SELECT symbol, price_timestamp, row_number() OVER series AS n,
        greatest(price_usd - lag(price_usd) OVER series, 0) AS gain,
        greatest(lag(price_usd) OVER series - price_usd, 0) AS loss
    FROM {{valid_candles}}
    WINDOW series AS (PARTITION BY symbol ORDER BY price_timestamp)
), smoothed(symbol, n, avg_gain, avg_loss) AS (
    SELECT symbol, 15::BIGINT, sum(gain) / 14, sum(loss) / 14
    FROM moves WHERE n <= 15 GROUP BY symbol
    UNION ALL
    SELECT m.symbol, m.n, (13 * avg_gain + gain) / 14, (13 * avg_loss + loss) / 14
    FROM smoothed s
    JOIN moves m ON m.symbol = s.symbol AND m.n = s.n + 1
)
SELECT symbol, price_timestamp, avg_gain, avg_loss,
    if(avg_loss = 0, 100, 100 * avg_gain / (avg_gain + avg_loss)) AS rsi
FROM moves
LEFT JOIN smoothed USING (symbol, n)
