"""Data quality checks on the inputs before a load and on the warehouse after it."""
