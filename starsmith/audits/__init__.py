"""Pre-load data quality checks and audits of the data that a load drops or overwrites."""
