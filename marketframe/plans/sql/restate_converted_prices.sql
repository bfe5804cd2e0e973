WITH added AS {{added_fx_rates}},
raw_fx_rates AS (FROM added)
FROM {{price_history}}
WHERE price_timestamp::DATE IN (SELECT date FROM added)
