WITH ranks AS (
    SELECT pair_symbol, run_at, min(rank) AS best
    FROM {{parse_market_listing}}
    WHERE rank IS NOT NULL
    GROUP BY pair_symbol, run_at
)
SELECT symbol, price_timestamp, price_usd, run_at AS rank_run_at, best AS market_cap_rank,
    (best <= 5) IS TRUE AS is_top_5
FROM {{valid_candles}}
ASOF LEFT JOIN ranks ON pair_symbol = symbol AND price_timestamp >= run_at
