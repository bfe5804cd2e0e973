"""Incremental loading of the three stored tables: tracked assets, daily rates and hourly candles.

The tables are the loader's only state. Each step derives what is still missing from them, so it
is always safe to rerun a step or restart after a failure.
"""
