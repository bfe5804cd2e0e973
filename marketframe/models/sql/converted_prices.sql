SELECT symbol, coin_name, market_cap_rank, candle.* EXCLUDE (symbol, close_time),
    (SELECT max(rate) FROM raw_fx_rates WHERE date = price_timestamp::DATE) AS usd_ngn_rate,
    price_usd * (SELECT max(rate) FROM raw_fx_rates WHERE date = price_timestamp::DATE) AS price_ngn
FROM {{clean_candles}} candle
LEFT JOIN {{clean_assets}} USING (symbol)
