"""Data quality checks: input validation and the reliability of early-cutoff data."""
