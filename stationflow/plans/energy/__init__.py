"""Weather-based analysis of turbine production and metered consumption."""
