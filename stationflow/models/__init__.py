"""Statistical models of wind, production and consumption, fitted by Spark aggregations."""
