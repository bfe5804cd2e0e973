WITH identifiers(table_name, column_name, value) AS (
    SELECT 'raw_fx_rates', 'date', date::VARCHAR FROM raw_fx_rates
    UNION ALL SELECT 'target_coins', 'pair_symbol', pair_symbol FROM target_coins
    UNION ALL SELECT 'target_coins', 'coin_id', coin_id FROM target_coins
    UNION ALL SELECT 'kline_pages', 'reply_id', reply_id::VARCHAR FROM kline_pages
    UNION ALL SELECT 'trade_ticks', 'trade_id', trade_id::VARCHAR FROM trade_ticks
)
SELECT *, count(value) AS n_rows FROM identifiers GROUP BY ALL HAVING n_rows > 1
