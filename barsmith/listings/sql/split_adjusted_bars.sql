-- uses: dated_daily_bars, merged_snapshots
WITH splits AS (
    SELECT ticker, snapshot_date,
           shares / lag(shares) OVER (PARTITION BY ticker ORDER BY snapshot_date) AS ratio
    FROM merged_snapshots
    WHERE shares > 0
    QUALIFY ratio >= 1.4 OR ratio <= 0.7
), factored AS (
    SELECT *, coalesce(
        (SELECT product(ratio) FROM splits WHERE splits.ticker = bar.ticker AND snapshot_date > day), 1
    ) AS factor
    FROM dated_daily_bars AS bar
)
SELECT ticker, day, factor, open / factor AS open, high / factor AS high, low / factor AS low,
       close / factor AS close, volume * factor AS volume
FROM factored
