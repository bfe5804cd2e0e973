WITH sent AS {{typed_candles}},
pages AS (
    SELECT reply_id,
        max(max(epoch_ms(open_time)) + 1) OVER (
            PARTITION BY symbol ORDER BY fetched_at, reply_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS moved_cursor
    FROM sent
    GROUP BY symbol, fetched_at, reply_id
)
SELECT DISTINCT ON (reply_id, open_time)
    symbol, open_time, open, high, low, close, volume, close_time, reply_id
FROM sent
JOIN pages USING (reply_id)
JOIN {{load_cursors}} USING (symbol)
WHERE epoch_ms(open_time) >= greatest(start_ts, moved_cursor)
ORDER BY pos DESC
