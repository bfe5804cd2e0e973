SELECT *,
    CASE
        WHEN round(rsi_14h, 6) > 70 THEN 'overbought'
        WHEN round(rsi_14h, 6) < 30 THEN 'oversold'
        ELSE 'neutral'
    END AS zone
FROM {{market_signals}}
WHERE symbol IS NOT NULL AND price_timestamp IS NOT NULL AND price_usd > 0
