"""Business constants used by the loader and the marts."""

from datetime import date, datetime, timedelta

# Pairs are quoted in USDT, which is treated as USD; local prices are in NGN.
QUOTE_ASSET = "USDT"
BASE_CURRENCY = "USD"
LOCAL_CURRENCY = "NGN"

# Loader limits: history start date, tracked asset selection and batch size per run.
HISTORY_START = date(2025, 1, 1)
LISTED_CANDIDATES = 25
TRACKED_ASSETS = 10
ASSET_MAX_AGE = timedelta(hours=23)
CANDLES_PER_RUN = 1000

# Mart parameters: the top-rank cutoff and the indicator window sizes in hourly rows.
TOP_RANK = 5
MOVING_AVERAGE_ROWS = 168
RSI_ROWS = 14

# Default run time (UTC) for the predefined queries, fixed so that results are reproducible.
DEFAULT_CLOCK = datetime(2025, 3, 20, 7)

# Default train/test split: forecasts train on data before this time and score the rest.
DEFAULT_SPLIT = datetime(2025, 3, 9)
