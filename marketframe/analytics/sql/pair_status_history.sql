WITH seen AS (
    SELECT symbol, run_at, count(*) FILTER (pair_status = 'TRADING') > 0 AS is_tradable
    FROM {{parse_exchange_info}}
    WHERE symbol IS NOT NULL AND quote_asset = 'USDT'
    GROUP BY symbol, run_at
), numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY symbol ORDER BY run_at)
            - row_number() OVER (PARTITION BY symbol, is_tradable ORDER BY run_at) AS stretch
    FROM seen
)
SELECT symbol, min(run_at) AS valid_from,
    lead(valid_from) OVER (PARTITION BY symbol ORDER BY valid_from) AS valid_to,
    is_tradable, count(*) AS n_runs
FROM numbered
GROUP BY symbol, is_tradable, stretch
