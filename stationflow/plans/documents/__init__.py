"""Parsing and validation of fetched documents."""
