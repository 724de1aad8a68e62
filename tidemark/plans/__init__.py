"""Composed jobs: the feature frame, training, forecasting, ingest and reports."""
