"""Prediction and scoring models, each trained only on data available before its cutoff date."""
