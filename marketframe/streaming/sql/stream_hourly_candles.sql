FROM {{hourly_candles}}
