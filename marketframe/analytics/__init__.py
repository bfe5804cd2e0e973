"""Analytics built on top of the marts.

Unless noted otherwise, ``candles`` holds validated candles: complete, plausible and unique per
pair and clock hour. ``fx`` holds the staged FX rates and ``coins`` the staged assets.
"""
