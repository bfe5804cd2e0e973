SELECT DISTINCT ON (date) date AS fx_date, rate AS usd_ngn_rate, target_currency
FROM raw_fx_rates
ORDER BY rate DESC, target_currency DESC
