WITH batch AS (
    SELECT pair_symbol, coin_id, name, symbol, rank, image_url,
        TIMESTAMP '2025-03-20 07:00' AS updated_at
    FROM {{top_tradable}}
    WHERE run_at = (SELECT max(run_at) FROM exchange_replies)
        AND NOT (SELECT is_fresh FROM {{load_freshness}})
)
FROM batch
UNION ALL
FROM target_coins ANTI JOIN batch USING (pair_symbol)
