WITH batch AS (
    SELECT DISTINCT ON (pair_symbol) pair_symbol, coin_id, name, a.symbol, rank, image_url,
        TIMESTAMP '2025-03-20 07:00' AS updated_at
    FROM {{parse_market_listing}} a
    JOIN (SELECT DISTINCT reply_id, fetched_at FROM listing_pages) USING (reply_id)
    JOIN {{tradable_pairs}} p ON p.run_at = a.run_at AND p.symbol = a.pair_symbol
    WHERE a.run_at = (SELECT max(run_at) FROM exchange_replies)
    ORDER BY page, fetched_at DESC, reply_id DESC, pos
)
FROM batch
UNION ALL
FROM target_coins ANTI JOIN batch USING (pair_symbol)
