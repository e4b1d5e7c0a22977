"""Data quality checks for landed files and the warehouse."""
