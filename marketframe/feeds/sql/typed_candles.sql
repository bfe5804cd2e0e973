SELECT reply_id, pos::INTEGER AS pos, fetched_at, symbol,
    epoch_ms(c[1]::BIGINT) AS open_time,
    c[2]::DOUBLE AS open, c[3]::DOUBLE AS high, c[4]::DOUBLE AS low, c[5]::DOUBLE AS close,
    c[6]::DOUBLE AS volume,
    epoch_ms(c[7]::BIGINT) AS close_time
FROM (
    SELECT reply_id, fetched_at, symbol,
        unnest(candles) AS c, generate_subscripts(candles, 1) - 1 AS pos
    FROM {{inspected_pages}}
    WHERE reason IS NULL
)
