SELECT pair_symbol AS symbol, max(open_time) AS last_open_time,
    coalesce(epoch_ms(last_open_time) + 1, epoch_ms(TIMESTAMP '2025-01-01')) AS start_ts
FROM target_coins
LEFT JOIN raw_klines ON raw_klines.symbol = pair_symbol
GROUP BY pair_symbol
