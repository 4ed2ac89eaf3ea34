-- uses: dated_daily_bars, merged_snapshots
WITH series AS (
    SELECT composite_figi, day, bar.ticker, close, shares, snapshot_date
    FROM dated_daily_bars AS bar
    ASOF JOIN (SELECT * FROM merged_snapshots WHERE composite_figi IS NOT NULL AND shares > 0) AS known
        ON known.ticker = bar.ticker AND day >= snapshot_date
    WHERE low > 0
    QUALIFY row_number() OVER (
        PARTITION BY composite_figi, day ORDER BY snapshot_date DESC, bar.ticker DESC
    ) = 1
), paired AS (
    SELECT later.*, earlier.day AS prev_day, earlier.ticker AS prev_ticker,
           earlier.close AS prev_close, later.shares / earlier.shares AS growth,
           later.snapshot_date <> earlier.snapshot_date OR growth <> 1 AS is_news
    FROM series AS later
    ASOF JOIN series AS earlier
        ON later.composite_figi = earlier.composite_figi AND later.day > earlier.day
), splits AS (
    SELECT move.composite_figi, move.day, told.growth AS ratio
    FROM paired AS move
    ASOF JOIN (SELECT * FROM paired WHERE is_news) AS told
        ON told.composite_figi = move.composite_figi AND move.day <= told.day
    QUALIFY (ratio >= 1.4 OR ratio <= 0.7) AND row_number() OVER (
        PARTITION BY move.composite_figi, told.day
        ORDER BY abs(ln(move.close / move.prev_close * told.growth)), move.day DESC
    ) = 1
)
SELECT composite_figi, day, ticker, prev_day, prev_ticker, close,
       coalesce(ratio, 1) AS split_ratio,
       close * split_ratio / prev_close - 1 AS daily_return
FROM paired LEFT JOIN splits USING (composite_figi, day)
