-- uses: dated_daily_bars
WITH restated AS (
    SELECT ticker, day,
           arg_min(price, trade_no) AS open, max(price) AS high, min(price) AS low,
           arg_max(price, trade_no) AS close, sum(size)::BIGINT AS volume,
           sum(price * size) / sum(size) AS vwap, count(*) AS count
    FROM flagged_trades WHERE daily AND NOT list_has_any(conditions, [13, 37]) GROUP BY ticker, day
)
SELECT ticker, day, if(restated.count IS NULL, 'delete', 'update') AS action,
       former.close AS old_close, former.volume AS old_volume, former.count AS old_count,
       restated.* EXCLUDE (ticker, day)
FROM dated_daily_bars AS former LEFT JOIN restated USING (ticker, day)
WHERE restated.count IS DISTINCT FROM former.count
