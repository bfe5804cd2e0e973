SELECT symbol, open_time, open, high, low, close, volume, close_time, fetched_at, reply_id
FROM {{typed_candles}}
QUALIFY 1 = row_number() OVER (
    PARTITION BY symbol, open_time ORDER BY fetched_at DESC, reply_id DESC, pos DESC
)
