"""Forecasting, risk scoring and segmentation models trained on historical data."""
