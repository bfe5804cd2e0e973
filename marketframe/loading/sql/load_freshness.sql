SELECT max(updated_at) AS last_update,
    (TIMESTAMP '2025-03-20 07:00' - last_update < INTERVAL 23 HOURS) IS TRUE AS is_fresh,
    (SELECT count(*) FROM raw_fx_rates WHERE date = '2025-03-20') AS n_rates_today,
    EXISTS (FROM raw_fx_rates WHERE date = '2025-03-20') AS has_rate
FROM target_coins
