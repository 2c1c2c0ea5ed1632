"""Forecasting and machine learning models trained on trip data."""
