WITH batch AS (
    SELECT DISTINCT ON (date) date, base_currency, target_currency, rate
    FROM {{usable_rates}}
    WHERE feed = 'archive'
    ORDER BY fetched_at DESC, reply_id DESC
)
FROM batch
UNION ALL
FROM raw_fx_rates ANTI JOIN batch USING (date)
