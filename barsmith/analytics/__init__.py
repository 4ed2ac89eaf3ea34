"""Market statistics derived from trades and bars."""
