WITH replies AS (
    SELECT DISTINCT reply_id, run_at, page, try_cast(payload AS JSON) AS listed
    FROM listing_pages
    WHERE status = 200
), entries AS (
    SELECT reply_id, run_at, page,
        unnest(listed -> '$[*]') AS entry,
        generate_subscripts(listed -> '$[*]', 1) - 1 AS pos
    FROM replies
    WHERE json_type(listed) = 'ARRAY'
)
SELECT reply_id, pos::INTEGER AS pos, run_at, page,
    entry ->> 'id' AS coin_id,
    entry ->> 'name' AS name,
    upper(entry ->> 'symbol') AS symbol,
    upper(entry ->> 'symbol') || 'USDT' AS pair_symbol,
    (entry ->> 'market_cap_rank')::INTEGER AS rank,
    entry ->> 'image' AS image_url
FROM entries
WHERE (entry ->> 'symbol') IS NOT NULL
