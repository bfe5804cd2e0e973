WITH signals AS {{priced_signals}},
newest AS (SELECT DISTINCT ON (symbol) * FROM signals ORDER BY price_timestamp DESC)
SELECT a.symbol, a.coin_name, market_cap_rank, is_top_5, n.price_timestamp, n.price_usd,
    n.price_ngn, n.moving_avg_7d_usd, n.rsi_14h, n.trend_signal,
    n.price_usd / earlier.price_usd - 1 AS change_24h
FROM {{asset_dimension}} a
LEFT JOIN newest n ON n.symbol = a.symbol
LEFT JOIN signals earlier
    ON earlier.symbol = a.symbol AND earlier.price_timestamp = n.price_timestamp - INTERVAL 24 HOURS
