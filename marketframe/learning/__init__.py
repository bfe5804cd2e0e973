"""Models trained on valid candles: next-hour forecasting, clustering and anomaly scoring.

Features are window and aggregate expressions, and training is distributed. Only coefficients and
cluster centres are collected to the driver.
"""
