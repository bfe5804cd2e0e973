WITH quoted AS (
    SELECT 'spot' AS feed, reply_id, date, fetched_at,
        try_cast(payload AS JSON)
            ->> '$."Realtime Currency Exchange Rate"."5. Exchange Rate"' AS quote
    FROM fx_spot_replies
    UNION
    SELECT 'archive', reply_id, date, fetched_at,
        (try_cast(payload AS JSON) -> '$.usd.ngn')::VARCHAR
    FROM fx_archive_replies
    WHERE status = 200
)
SELECT feed, reply_id, date, fetched_at, 'USD' AS base_currency, 'NGN' AS target_currency,
    try_cast(quote AS DOUBLE) AS rate
FROM quoted
WHERE isfinite(rate) AND (feed = 'spot' OR rate <> 0)
