"""Data quality checks to run on shop data before export."""
