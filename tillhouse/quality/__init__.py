"""Data quality checks for malformed input, values lost in cleaning and join discrepancies."""
