"""DataFrame transformations for extraction, cleaning, data quality checks and analytics."""
