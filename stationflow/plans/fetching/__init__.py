"""Fetching weather service responses into the landing zone."""
