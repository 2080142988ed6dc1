"""Command-line interface, with one command per scheduled or manually triggered job."""
