"""Ratings, forecasts and other models, with distributed training and inference."""
