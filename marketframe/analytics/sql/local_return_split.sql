WITH months AS (
    SELECT symbol, date_trunc('month', price_timestamp)::DATE AS month_start,
        min({time: price_timestamp, usd: price_usd, rate: usd_ngn_rate}) AS opening,
        max({time: price_timestamp, usd: price_usd, rate: usd_ngn_rate}) AS closing
    FROM {{valid_candles}}
    JOIN {{clean_fx_rates}} ON fx_date = price_timestamp::DATE AND usd_ngn_rate > 0
    GROUP BY symbol, month_start
    HAVING count(*) >= 2
)
SELECT symbol, month_start, opening.time AS first_time, closing.time AS last_time,
    closing.usd / opening.usd - 1 AS usd_return,
    closing.rate / opening.rate - 1 AS fx_return,
    closing.usd * closing.rate / (opening.usd * opening.rate) - 1 AS ngn_return
FROM months
