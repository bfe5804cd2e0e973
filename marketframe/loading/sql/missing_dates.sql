SELECT date, strftime(date, '%Y-%m-%d') AS archive_key,
    (
        SELECT count(DISTINCT (symbol, open_time))
        FROM raw_klines
        WHERE open_time::DATE = date AND symbol IS NOT NULL
    ) AS n_candles
FROM (SELECT range::DATE AS date FROM range(DATE '2025-01-01', DATE '2025-03-20', INTERVAL 1 DAY))
ANTI JOIN raw_fx_rates USING (date)
