"""Setting up, reading, compacting and exporting the store."""
