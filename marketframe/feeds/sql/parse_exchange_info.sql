WITH replies AS (
    SELECT DISTINCT reply_id, run_at, try_cast(payload AS JSON) -> 'symbols' AS listed
    FROM exchange_replies
    WHERE status = 200
), entries AS (
    SELECT reply_id, run_at,
        unnest(listed -> '$[*]') AS entry,
        generate_subscripts(listed -> '$[*]', 1) - 1 AS pos
    FROM replies
    WHERE json_type(listed) = 'ARRAY'
)
SELECT reply_id, pos::INTEGER AS pos, run_at,
    entry ->> 'symbol' AS symbol,
    entry ->> 'status' AS pair_status,
    entry ->> 'quoteAsset' AS quote_asset
FROM entries
