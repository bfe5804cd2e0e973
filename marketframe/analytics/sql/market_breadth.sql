SELECT price_timestamp, count(*) AS n_symbols,
    count(*) FILTER (trend_signal = 'Bullish') AS n_bullish,
    n_bullish / n_symbols AS bullish_share,
    median(rsi_14h) AS median_rsi,
    sum(if(volume_crypto > 0, price_usd * volume_crypto, 0)) AS turnover_usd
FROM {{priced_signals}}
WHERE price_timestamp = date_trunc('hour', price_timestamp)
GROUP BY price_timestamp
