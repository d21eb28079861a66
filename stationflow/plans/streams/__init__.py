"""Queries that run the streaming jobs by replaying a table in batches."""
