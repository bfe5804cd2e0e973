SELECT symbol, coin_name, price_timestamp,
    open_price AS open_usd, high_price AS high_usd, low_price AS low_usd, price_usd AS close_usd,
    open_usd * usd_ngn_rate AS open_ngn, high_usd * usd_ngn_rate AS high_ngn,
    low_usd * usd_ngn_rate AS low_ngn, close_usd * usd_ngn_rate AS close_ngn,
    volume_crypto, usd_ngn_rate
FROM {{converted_prices}}
