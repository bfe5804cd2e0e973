WITH newest AS (
    SELECT arg_max(reply_id, (fetched_at, reply_id)) AS reply_id
    FROM listing_pages
    WHERE page = 1 AND status = 200 AND json_type(try_cast(payload AS JSON)) = 'ARRAY'
    GROUP BY run_at
), placed AS (
    SELECT a.*, row_number() OVER (PARTITION BY a.run_at ORDER BY pos)::INTEGER AS place
    FROM {{parse_market_listing}} a
    JOIN newest USING (reply_id)
    JOIN {{tradable_pairs}} p ON p.run_at = a.run_at AND p.symbol = a.pair_symbol
    WHERE pos < 25
)
SELECT run_at, pair_symbol, place, coin_id, name, symbol, rank, image_url
FROM placed
WHERE place <= 10
QUALIFY place = min(place) OVER (PARTITION BY run_at, pair_symbol)
