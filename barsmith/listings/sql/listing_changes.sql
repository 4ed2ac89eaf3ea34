-- uses: merged_snapshots
WITH steps AS (
    SELECT snapshot_date AS later, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS earlier
    FROM (SELECT DISTINCT snapshot_date FROM tickers)
    QUALIFY earlier IS NOT NULL
), events AS (
    SELECT later AS snapshot_date, ticker, if(seen.snapshot_date = later, 'added', 'removed') AS event,
           name, composite_figi
    FROM steps JOIN merged_snapshots AS seen ON seen.snapshot_date IN (earlier, later)
    QUALIFY count(*) OVER (PARTITION BY later, ticker) = 1
)
SELECT *, (
    SELECT min(other.ticker) FROM events AS other
    WHERE other.snapshot_date = events.snapshot_date AND other.event <> events.event
      AND other.composite_figi = events.composite_figi
) AS other_ticker
FROM events
