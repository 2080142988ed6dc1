"""Query named business metrics by any dimensions and time grain available to their fact table."""
