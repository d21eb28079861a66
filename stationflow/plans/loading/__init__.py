"""Loading responses and staged rows into a store."""
