"""Batch jobs that plan requests and load, refresh, repair and publish the store."""
