"""Warehouse-wide jobs: full build, scheduled refresh and build with data quality checks."""
