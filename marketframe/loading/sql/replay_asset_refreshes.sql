WITH RECURSIVE top_assets AS {{top_tradable}},
refreshes(run_at) AS (
    SELECT min(run_at) FROM top_assets
    UNION ALL
    SELECT (SELECT min(t.run_at) FROM top_assets t WHERE t.run_at >= r.run_at + INTERVAL 23 HOURS)
    FROM refreshes r
    WHERE r.run_at IS NOT NULL
)
SELECT DISTINCT ON (pair_symbol) pair_symbol, coin_id, name, symbol, rank, image_url,
    run_at AS updated_at, count(*) OVER (PARTITION BY pair_symbol) AS n_refreshes
FROM top_assets SEMI JOIN refreshes USING (run_at)
ORDER BY run_at DESC
