"""Forecasting, clustering and scoring models trained on the bar history."""
