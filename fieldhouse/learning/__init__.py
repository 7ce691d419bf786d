"""Spark ML models trained on historical seasons."""
