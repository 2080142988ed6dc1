"""Tallyhouse: PySpark jobs for a sales warehouse, its metrics and its data quality checks."""
