SELECT symbol, coin_name, market_cap_rank, image_url, (market_cap_rank <= 5) IS TRUE AS is_top_5
FROM {{clean_assets}}
