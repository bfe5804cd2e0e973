SELECT symbol, epoch_ms(min(price_timestamp)) AS start_ts,
    date_diff('hour', min(price_timestamp), max(price_timestamp)) + 1 AS n_candles,
    count(*) AS missing_hours
FROM {{fill_candle_gaps}}
WHERE is_filled AND symbol IN (SELECT pair_symbol FROM target_coins)
GROUP BY symbol, floor(epoch(price_timestamp) / 3600 / 1000)
