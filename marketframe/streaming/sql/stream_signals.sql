SELECT * EXCLUDE (coin_name, price_ngn, usd_ngn_rate, volume_crypto)
FROM {{market_signals}}
WHERE symbol IS NOT NULL AND price_timestamp IS NOT NULL
