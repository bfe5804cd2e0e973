WITH per_run AS (
    SELECT DISTINCT ON (coin_id, run_at) coin_id, run_at, name, symbol, rank
    FROM {{parse_market_listing}}
    JOIN (SELECT DISTINCT reply_id, fetched_at FROM listing_pages) USING (reply_id)
    WHERE coin_id IS NOT NULL
    ORDER BY fetched_at DESC, reply_id DESC, pos
), changes AS (
    FROM per_run
    QUALIFY (name, symbol, rank)
        IS DISTINCT FROM lag((name, symbol, rank)) OVER (PARTITION BY coin_id ORDER BY run_at)
)
SELECT coin_id, run_at AS valid_from,
    lead(run_at) OVER (PARTITION BY coin_id ORDER BY run_at) AS valid_to,
    name, symbol, rank, valid_to IS NULL AS is_current
FROM changes
