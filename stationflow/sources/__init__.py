"""Data sources and sinks: the weather service, Parquet tables and databases."""
