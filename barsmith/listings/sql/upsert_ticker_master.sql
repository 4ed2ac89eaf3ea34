-- uses: merged_snapshots
SELECT ticker, min(snapshot_date) OVER (PARTITION BY ticker) AS first_seen, snapshot_date AS last_seen,
       name, primary_exchange, type, cik, composite_figi, sic_code,
       shares AS share_class_shares_outstanding, snapshot_date = max(snapshot_date) OVER () AS active
FROM merged_snapshots
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY ticker)
