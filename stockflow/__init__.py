"""Inventory analytics on Spark: loads, reorder policies, backtests and stock health reports."""
