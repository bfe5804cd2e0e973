SELECT date_trunc('hour', fetched_at) AS hour_start,
    count(*) AS n_replies,
    count(*) FILTER (status IS DISTINCT FROM 200) AS n_http_errors,
    count(reason) FILTER (status = 200) AS n_bad_pages,
    count(*) FILTER (reason IS NULL AND len(candles) = 0) AS n_empty_pages,
    sum(if(reason IS NULL, len(candles), 0))::BIGINT AS n_candles
FROM {{inspected_pages}}
GROUP BY hour_start
