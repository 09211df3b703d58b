"""Forecasting, imputation, clustering and recommendation models trained on order lines."""
