"""Jobs over the daily ticker snapshots: symbol history, issuers and share counts."""
