WITH target_coins AS (
    FROM {{top_tradable}} WHERE run_at = (SELECT max(run_at) FROM exchange_replies)
), raw_klines AS (
    SELECT NULL::VARCHAR AS symbol, NULL::TIMESTAMP AS open_time WHERE false
)
SELECT * EXCLUDE (run_no) FROM {{candle_backlog}} WHERE run_no = 1
