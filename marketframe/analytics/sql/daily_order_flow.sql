WITH newest AS (
    SELECT symbol, epoch_ms(c[1]::BIGINT) AS open_time,
        c[8] AS value, c[9] AS trades, c[11] AS bought
    FROM (
        SELECT *, unnest(candles) AS c, generate_subscripts(candles, 1) AS pos
        FROM {{inspected_pages}}
        WHERE reason IS NULL)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY symbol, open_time ORDER BY fetched_at DESC, reply_id DESC, pos DESC)
)
SELECT symbol, open_time::DATE AS price_date, count(*) AS n_candles,
    sum(trades::BIGINT)::BIGINT AS n_trades, sum(value::DOUBLE) AS turnover_usd,
    sum(bought::DOUBLE) AS taker_buy_usd, taker_buy_usd / nullif(turnover_usd, 0) AS buy_share,
    turnover_usd / nullif(n_trades, 0) AS mean_trade_usd
FROM newest
WHERE regexp_full_match(trades, '-?\d+') AND try_cast(trades AS BIGINT) >= 0
    AND regexp_full_match(value, '-?\d+(\.\d+)?([eE][+-]?\d+)?') AND try_cast(value AS DOUBLE) >= 0
    AND regexp_full_match(bought, '-?\d+(\.\d+)?([eE][+-]?\d+)?')
    AND try_cast(bought AS DOUBLE) >= 0
GROUP BY symbol, price_date
