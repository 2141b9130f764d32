"""Data quality jobs that use models trained on warehouse data."""
