"""Statistical and machine learning models fitted to trades, bars and ticker snapshots."""
