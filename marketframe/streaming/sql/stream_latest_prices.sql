SELECT DISTINCT ON (symbol) symbol, coin_name, trade_id, trade_time, price AS price_usd,
    price * usd_ngn_rate AS price_ngn
FROM trade_ticks
LEFT JOIN {{clean_assets}} USING (symbol)
LEFT JOIN {{clean_fx_rates}} ON fx_date = trade_time::DATE
WHERE price > 0 AND quantity > 0
ORDER BY trade_time DESC, trade_id DESC
