-- uses: merged_snapshots
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY snapshot_date) - row_number() OVER (
        PARTITION BY ticker, name, primary_exchange, type, cik, composite_figi ORDER BY snapshot_date
    ) AS run
    FROM merged_snapshots
)
SELECT ticker, min(snapshot_date) AS valid_from,
       lead(min(snapshot_date)) OVER (PARTITION BY ticker ORDER BY min(snapshot_date)) AS valid_to,
       name, primary_exchange, type, cik, composite_figi, count(*) AS snapshots
FROM runs
GROUP BY ticker, run, name, primary_exchange, type, cik, composite_figi
