-- uses: flagged_trades
SELECT ticker, midnight AS time,
       arg_min(price, trade_no) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, trade_no) AS close, sum(size)::BIGINT AS volume,
       sum(price * size) / sum(size) AS vwap, count(*) AS count,
       count(DISTINCT file_date) AS partials
FROM flagged_trades
WHERE daily
GROUP BY ticker, midnight
