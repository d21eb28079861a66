"""Per-station weather statistics and models."""
