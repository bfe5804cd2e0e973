WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([symbol_a, symbol_b]) AS member, unnest([symbol_b, symbol_a]) AS neighbour
    FROM {{all_comoving_pairs}}
), reached(symbol, member) AS (
    SELECT symbol, symbol FROM {{return_norms}}
    UNION
    SELECT symbol, neighbour FROM reached JOIN links USING (member)
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size FROM reached GROUP BY symbol
