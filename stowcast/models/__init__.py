"""Boosted-tree forecasters on Spark ML: encoding, fitting, backtesting and forecasting."""
