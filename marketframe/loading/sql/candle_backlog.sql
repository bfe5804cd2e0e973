-- The sent candles that are not yet stored, with the run that will load each.
SELECT sent.* EXCLUDE (fetched_at, reply_id),
    ceil(row_number() OVER (PARTITION BY symbol ORDER BY open_time) / 1000)::INTEGER AS run_no
FROM {{newest_sent_candles}} sent
JOIN {{load_cursors}} USING (symbol)
WHERE epoch_ms(open_time) >= start_ts
