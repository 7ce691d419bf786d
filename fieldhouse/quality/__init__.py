"""Data-quality reports on the incoming responses and on the stored tables."""
