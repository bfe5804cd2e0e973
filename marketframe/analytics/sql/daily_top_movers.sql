WITH days AS (SELECT *, close_usd / open_usd - 1 AS day_return FROM {{daily_candles}}),
placed AS (
    SELECT *, 'gainer' AS side,
        row_number() OVER (PARTITION BY price_date ORDER BY day_return DESC, symbol) AS place
    FROM days WHERE day_return > 0
    UNION ALL
    SELECT *, 'loser', row_number() OVER (PARTITION BY price_date ORDER BY day_return, symbol)
    FROM days WHERE day_return < 0
)
SELECT price_date, side, place::INTEGER AS place, symbol, coin_name, day_return
FROM placed
LEFT JOIN {{clean_assets}} USING (symbol)
WHERE place <= 10
