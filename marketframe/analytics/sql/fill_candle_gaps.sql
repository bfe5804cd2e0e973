WITH candles AS {{valid_candles}},
hours AS (
    SELECT symbol,
        unnest(generate_series(min(price_timestamp), max(price_timestamp), INTERVAL 1 HOUR)) AS slot
    FROM candles
    GROUP BY symbol
)
SELECT hours.symbol, slot AS price_timestamp,
    if(slot = c.price_timestamp, open_price, price_usd) AS open_price,
    if(slot = c.price_timestamp, high_price, price_usd) AS high_price,
    if(slot = c.price_timestamp, low_price, price_usd) AS low_price,
    price_usd,
    if(slot = c.price_timestamp, volume_crypto, 0) AS volume_crypto,
    slot > c.price_timestamp AS is_filled
FROM hours
ASOF JOIN candles c ON c.symbol = hours.symbol AND c.price_timestamp <= slot
