SELECT DISTINCT ON (coin_id) coin_id, name, symbol, pair_symbol, rank, image_url,
    min(fetched_at) OVER (PARTITION BY coin_id) AS first_seen_at, fetched_at AS updated_at
FROM {{parse_market_listing}}
JOIN (SELECT DISTINCT reply_id, fetched_at FROM listing_pages) USING (reply_id)
WHERE coin_id IS NOT NULL
ORDER BY fetched_at DESC, reply_id DESC, pos
