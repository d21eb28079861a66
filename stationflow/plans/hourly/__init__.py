"""Hourly averages and their refreshes."""
