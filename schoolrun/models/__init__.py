"""Estimation, forecasting and segmentation jobs trained on historical incidents."""
