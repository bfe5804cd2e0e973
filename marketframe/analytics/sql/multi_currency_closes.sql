WITH newest AS (
    SELECT DISTINCT ON (date) date, try_cast(payload AS JSON) -> 'usd' AS quotes
    FROM fx_archive_replies
    WHERE status = 200 AND json_type(quotes) = 'OBJECT'
    ORDER BY fetched_at DESC, reply_id DESC
), currencies AS (
    SELECT date, currency, try_cast((quotes -> currency)::VARCHAR AS DOUBLE) AS rate
    FROM (SELECT *, unnest(json_keys(quotes)) AS currency FROM newest)
)
SELECT symbol, price_date, currency, close_usd, rate, close_usd * rate AS close_local
FROM {{daily_candles}}
JOIN currencies ON date = price_date
WHERE rate > 0
