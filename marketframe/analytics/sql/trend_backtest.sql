WITH signals AS (
    SELECT *, price_usd > avg(price_usd) OVER (series ROWS 167 PRECEDING) * (1 + 1e-12) AS bullish
    FROM {{valid_candles}}
    WINDOW series AS (PARTITION BY symbol ORDER BY price_timestamp)
), positions AS (
    SELECT *, lag(bullish, 1, false) OVER series AS held, lag(price_usd) OVER series AS bought_at
    FROM signals
    WINDOW series AS (PARTITION BY symbol ORDER BY price_timestamp)
)
SELECT symbol, count(*) AS n_hours, count(*) FILTER (held) AS hours_held,
    count(*) FILTER (held <> bullish) AS n_trades,
    product(if(held, price_usd / bought_at, 1)) * pow(0.999, n_trades) - 1 AS strategy_return,
    arg_max(price_usd, price_timestamp) / arg_min(price_usd, price_timestamp) - 1 AS hold_return
FROM positions
GROUP BY symbol
