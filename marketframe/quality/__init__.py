"""Data quality checks, candle validation and reconciliation of stored tables against the feeds."""
