WITH bodies AS (
    SELECT DISTINCT reply_id, symbol, status, fetched_at, try_cast(payload AS JSON) AS body
    FROM kline_pages
), pages AS (
    SELECT *, [candle ->> '$[*]' FOR candle IN json_extract(body, '$[*]')] AS candles FROM bodies
)
SELECT reply_id, symbol, status, fetched_at, candles,
    CASE
        WHEN status IS DISTINCT FROM 200 THEN 'http'
        WHEN json_type(body) IS DISTINCT FROM 'ARRAY'
            OR len([t FOR t IN json_type(body, '$[*]') IF t <> 'ARRAY']) > 0 THEN 'json'
        WHEN len([c FOR c IN candles IF len(c) <> 12]) > 0 THEN 'shape'
        WHEN len([
            c FOR c IN candles
            IF NOT regexp_full_match(coalesce(c[1], ''), '-?\d+')
                OR NOT regexp_full_match(coalesce(c[7], '0'), '-?\d+')
                OR len([
                    v FOR v IN c[2:6] IF NOT regexp_full_match(v, '-?\d+(\.\d+)?([eE][+-]?\d+)?')
                ]) > 0
        ]) > 0 THEN 'number'
    END AS reason
FROM pages
