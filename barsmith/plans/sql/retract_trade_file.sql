-- uses: flagged_trades
WITH removed AS (
    SELECT ticker, day, count(*) AS removed_count
    FROM flagged_trades WHERE daily AND file_date = DATE '2024-01-16' GROUP BY ticker, day
), remaining AS (
    SELECT ticker, day,
           arg_min(price, trade_no) AS open, max(price) AS high, min(price) AS low,
           arg_max(price, trade_no) AS close, sum(size)::BIGINT AS volume,
           sum(price * size) / sum(size) AS vwap, count(*) AS count
    FROM flagged_trades WHERE daily AND file_date <> DATE '2024-01-16' GROUP BY ticker, day
)
SELECT ticker, day, if(count IS NULL, 'delete', 'update') AS action, removed_count,
       open, high, low, close, volume, vwap, count
FROM removed LEFT JOIN remaining USING (ticker, day)
