"""Data quality checks and corrections for the trade tape."""
