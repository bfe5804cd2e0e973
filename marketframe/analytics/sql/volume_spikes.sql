SELECT symbol, price_timestamp, volume_crypto,
    quantile_disc(volume_crypto, 0.5) OVER earlier AS median_volume,
    volume_crypto / nullif(median_volume, 0) AS ratio
FROM {{valid_candles}}
WINDOW earlier AS (
    PARTITION BY symbol ORDER BY price_timestamp ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER earlier >= 24 AND median_volume > 0 AND volume_crypto > 4 * median_volume
