SELECT symbol, price_timestamp, zone, lag(zone) OVER series AS previous_zone, price_usd, rsi_14h
FROM {{priced_signals}}
WINDOW series AS (PARTITION BY symbol ORDER BY price_timestamp)
QUALIFY row_number() OVER series > 14 AND zone NOT IN ('neutral', previous_zone)
