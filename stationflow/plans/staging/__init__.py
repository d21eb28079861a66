"""Constraints and arrival patterns of staged rows."""
