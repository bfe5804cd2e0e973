SELECT DISTINCT ON (date) date, base_currency, target_currency, rate
FROM {{usable_rates}} ANTI JOIN raw_fx_rates USING (date)
WHERE if(feed = 'spot', date = '2025-03-20', date BETWEEN '2025-01-01' AND '2025-03-19')
ORDER BY fetched_at, reply_id
