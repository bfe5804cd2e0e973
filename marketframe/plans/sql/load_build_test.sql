WITH refreshed AS {{refresh_assets}},
target_coins AS (FROM refreshed),
rates AS (
    FROM raw_fx_rates
    UNION ALL
    FROM {{added_fx_rates}} WHERE {{exchange_reachable}}
), candles AS (
    FROM raw_klines
    UNION ALL
    SELECT * EXCLUDE (run_no) FROM {{candle_backlog}} WHERE run_no = 1 AND {{exchange_reachable}}
),
raw_fx_rates AS (FROM rates),
raw_klines AS (FROM candles)
FROM {{market_signals}}
