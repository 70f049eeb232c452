"""Forecasting and recommendation models trained on the extracts and historical data."""
