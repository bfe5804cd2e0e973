SELECT symbol, price_timestamp::DATE AS price_date,
    first(open_price ORDER BY price_timestamp) AS open_usd,
    max(high_price) AS high_usd,
    min(low_price) AS low_usd,
    last(price_usd ORDER BY price_timestamp) AS close_usd,
    sum(volume_crypto) AS volume_crypto,
    count(*) AS n_hours,
    close_usd * max(usd_ngn_rate) AS close_ngn
FROM {{valid_candles}}
LEFT JOIN {{clean_fx_rates}} ON fx_date = price_timestamp::DATE
GROUP BY symbol, price_date
