WITH members AS {{top_tradable}},
ended AS (
    SELECT *,
        (
            SELECT min(run.run_at)
            FROM (SELECT run_at, list(pair_symbol) AS pairs FROM members GROUP BY run_at) run
            WHERE run.run_at > m.run_at AND NOT list_contains(pairs, m.pair_symbol)
        ) AS left_at
    FROM members m
)
SELECT pair_symbol, min(run_at) AS entered_at, left_at, count(*) AS n_runs, min(place) AS best_place
FROM ended
GROUP BY pair_symbol, left_at
