SELECT symbol, date_trunc('month', price_timestamp)::DATE AS month_start,
    count(*) AS n_candles,
    sum(price_usd * volume_crypto) AS turnover_usd,
    sum(price_usd * volume_crypto * usd_ngn_rate) AS turnover_ngn,
    count(*) - count(usd_ngn_rate) AS n_unconverted
FROM {{valid_candles}}
LEFT JOIN {{clean_fx_rates}} ON fx_date = price_timestamp::DATE
GROUP BY CUBE (symbol, month_start)
