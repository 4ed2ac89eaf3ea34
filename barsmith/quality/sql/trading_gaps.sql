-- uses: flagged_trades
WITH gaps AS (
    SELECT *, lead(time_ns) OVER (PARTITION BY ticker, day ORDER BY time_ns) - time_ns AS gap
    FROM (
        SELECT DISTINCT ticker, day, time_ns
        FROM flagged_trades WHERE intraday AND minutes_from_open BETWEEN 0 AND 389
    )
)
SELECT ticker, day, max(gap) AS longest_gap_ns,
       first(time_ns ORDER BY gap DESC, time_ns) AS gap_start_ns,
       count(*) FILTER (gap >= 300000000000) AS long_gaps
FROM gaps
WHERE gap IS NOT NULL
GROUP BY ticker, day
