"""Backtests of reorder policies against historical demand."""
