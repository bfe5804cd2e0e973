-- Brute force: every row lists the closes of its own frame and works its signals out from them.
WITH framed AS (
    SELECT *,
        list(price_usd) OVER (series ROWS 167 PRECEDING) AS week,
        list(price_usd) OVER (series ROWS 14 PRECEDING) AS recent
    FROM {{converted_prices}}
    WINDOW series AS (PARTITION BY symbol ORDER BY price_timestamp NULLS LAST)
), summed AS (
    SELECT *,
        list_sum([greatest(recent[i] - recent[i - 1], 0) FOR i IN range(1, 16)]) AS rises,
        list_sum([greatest(recent[i - 1] - recent[i], 0) FOR i IN range(1, 16)]) AS falls
    FROM framed
)
SELECT symbol, coin_name, price_timestamp, price_usd, price_ngn, usd_ngn_rate, volume_crypto,
    list_avg(week) AS moving_avg_7d_usd,
    if(open_price = 0, NULL, (high_price - low_price) / open_price) AS hourly_volatility_pct,
    if(falls = 0, 100, 100 * rises / (rises + falls)) AS rsi_14h,
    if(price_usd - moving_avg_7d_usd > 1e-12 * abs(moving_avg_7d_usd), 'Bullish', 'Bearish')
        AS trend_signal
FROM summed
