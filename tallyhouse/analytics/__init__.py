"""Dashboards, approximate aggregations and ML models built on the sales star schema."""

# Use the maximum Spark ML allows, so that training stops only at the convergence tolerance.
MAX_ITERATIONS = 2**31 - 1
