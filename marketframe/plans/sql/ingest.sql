WITH refreshed AS {{refresh_assets}},
target_coins AS (FROM refreshed),
added AS (FROM {{backfill_candles}} WHERE run_no = 1),
newest AS (
    SELECT DISTINCT ON (symbol) * FROM {{inspected_pages}} ORDER BY fetched_at DESC, reply_id DESC
)
SELECT symbol, start_ts, coalesce(n_rows, 0) AS n_rows, reason IS NOT NULL AS failed,
    greatest(cursors.last_open_time, added.last_open_time) AS last_open_time
FROM {{load_cursors}} cursors
LEFT JOIN added USING (symbol)
LEFT JOIN newest USING (symbol)
WHERE {{exchange_reachable}}
