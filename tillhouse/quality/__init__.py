"""Data quality checks for source data, cleaning results and gold table consistency."""
