"""Geospatial queries."""
