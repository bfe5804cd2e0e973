WITH pages AS {{inspected_pages}}
SELECT reply_id, symbol, status, fetched_at, reason,
    EXISTS (
        FROM pages later
        WHERE later.symbol = bad.symbol AND later.fetched_at > bad.fetched_at
            AND later.reason IS NULL
    ) AS recovered
FROM pages bad
WHERE reason IS NOT NULL
