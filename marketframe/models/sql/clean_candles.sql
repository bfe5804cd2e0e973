SELECT DISTINCT ON (symbol, price_timestamp) *
FROM raw_klines AS k(
    symbol, price_timestamp, open_price, high_price, low_price, price_usd, volume_crypto, close_time
)
ORDER BY close_time DESC, open_price DESC, high_price DESC, low_price DESC, price_usd DESC,
    volume_crypto DESC
