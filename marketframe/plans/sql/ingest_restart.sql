WITH refreshed AS {{refresh_assets}},
target_coins AS (FROM refreshed),
candles AS (
    SELECT symbol AS pair_symbol, open_time, false AS is_new FROM raw_klines
    UNION ALL
    SELECT symbol, open_time, true FROM {{candle_backlog}} WHERE {{exchange_reachable}}
)
SELECT pair_symbol AS symbol, count(is_new) AS n_rows, count(*) FILTER (is_new) AS n_added,
    min(open_time) AS first_open_time, max(open_time) AS last_open_time
FROM refreshed
LEFT JOIN candles USING (pair_symbol)
GROUP BY pair_symbol
