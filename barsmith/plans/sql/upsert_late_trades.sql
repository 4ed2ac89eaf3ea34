-- uses: flagged_trades
SELECT ticker, minute_start AS time, if(bool_or(file_date <= day), 'update', 'insert') AS action,
       count(*) FILTER (file_date > day) AS late_count,
       arg_min(price, trade_no) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, trade_no) AS close, sum(size)::BIGINT AS volume,
       sum(price * size) / sum(size) AS vwap, count(*) AS count
FROM flagged_trades
WHERE intraday
GROUP BY ticker, minute_start
HAVING late_count > 0
