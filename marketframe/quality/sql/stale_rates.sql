WITH archived AS (
    SELECT date, arg_max(rate, (fetched_at, reply_id)) AS archive_rate
    FROM {{usable_rates}}
    WHERE feed = 'archive'
    GROUP BY date
)
SELECT fx_date, usd_ngn_rate AS stored_rate, archive_rate, count(symbol) AS n_candles,
    coalesce(sum(price_usd * volume_crypto), 0) AS turnover_usd,
    turnover_usd * (archive_rate - coalesce(usd_ngn_rate, 0)) AS correction_ngn
FROM {{clean_fx_rates}}
JOIN archived ON date = fx_date
LEFT JOIN {{valid_candles}} ON price_timestamp::DATE = fx_date
WHERE usd_ngn_rate IS DISTINCT FROM archive_rate
GROUP BY fx_date, usd_ngn_rate, archive_rate
