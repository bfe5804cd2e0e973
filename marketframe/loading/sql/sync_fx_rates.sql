FROM raw_fx_rates
UNION ALL
FROM {{added_fx_rates}}
