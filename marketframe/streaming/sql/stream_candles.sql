FROM {{newest_sent_candles}}
