"""Forecasting, segmentation and scoring models trained on postings."""
