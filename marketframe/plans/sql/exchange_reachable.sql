SELECT count(*) > 0
FROM {{tradable_pairs}}
WHERE run_at = (SELECT max(run_at) FROM exchange_replies)
