"""Column expressions for market time, eligibility rules, labels, parsing and number formatting."""
