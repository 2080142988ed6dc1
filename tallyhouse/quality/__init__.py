"""Data quality checks: find failing rows, report statuses, block writes and record failures."""
