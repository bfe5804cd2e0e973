SELECT sent.symbol, open_time, if(kept.symbol IS NULL, 'missing', 'changed') AS issue,
    price_usd AS stored_close, close AS feed_close,
    volume_crypto AS stored_volume, volume AS feed_volume
FROM {{newest_sent_candles}} sent
LEFT JOIN {{clean_candles}} kept ON kept.symbol = sent.symbol AND price_timestamp = open_time
WHERE open_time <= (SELECT max(k.open_time) FROM raw_klines k WHERE k.symbol = sent.symbol)
    AND (
        kept.symbol IS NULL
        OR [open, high, low, close, volume]
            IS DISTINCT FROM [open_price, high_price, low_price, price_usd, volume_crypto]
    )
