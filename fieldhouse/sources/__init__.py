"""Data sources and sinks: the service, the response log, the store and databases."""
