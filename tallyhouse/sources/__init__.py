"""Read raw tables and their change logs with schema enforcement."""
