-- uses: judged_ticks
SELECT ticker, day,
       arg_min(price, trade_no) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, trade_no) AS close, sum(size)::BIGINT AS volume,
       sum(price * size) / sum(size) AS vwap, count(*) AS count
FROM judged_ticks
WHERE daily AND NOT bad
GROUP BY ticker, day
