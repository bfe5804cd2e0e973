SELECT k.symbol, count(*) AS n_rows,
    min(open_time) AS first_open_time, max(open_time) AS last_open_time,
    any_value(pair_symbol) AS misspelling_of
FROM raw_klines k
LEFT JOIN target_coins ON pair_symbol = upper(trim(k.symbol, ' '))
WHERE k.symbol IS NOT NULL AND k.symbol NOT IN (SELECT pair_symbol FROM target_coins)
GROUP BY k.symbol
