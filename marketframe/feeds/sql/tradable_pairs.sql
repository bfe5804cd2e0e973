SELECT DISTINCT run_at, symbol
FROM {{parse_exchange_info}}
WHERE pair_status = 'TRADING' AND quote_asset = 'USDT' AND symbol IS NOT NULL
