WITH merged AS {{upsert_candles}},
raw_klines AS (FROM merged)
FROM {{market_signals}}
