SELECT * REPLACE (
    nullif(symbol, '') AS symbol, nullif(coin_name, '') AS coin_name,
    nullif(image_url, '') AS image_url
)
FROM {{asset_dimension}}
