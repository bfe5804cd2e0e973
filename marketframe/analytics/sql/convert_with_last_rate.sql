SELECT symbol, price_timestamp, price_usd, fx_date AS rate_date, usd_ngn_rate,
    (price_timestamp::DATE - fx_date)::INTEGER AS rate_age_days,
    price_usd * usd_ngn_rate AS price_ngn
FROM {{valid_candles}}
ASOF LEFT JOIN (FROM {{clean_fx_rates}} WHERE usd_ngn_rate > 0) ON price_timestamp::DATE >= fx_date
