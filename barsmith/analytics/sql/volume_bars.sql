-- uses: flagged_trades
WITH numbered AS (
    SELECT *, ((sum(size) OVER (PARTITION BY ticker, day ORDER BY trade_no) - size) // 5000)::BIGINT AS bar_no
    FROM flagged_trades WHERE intraday
)
SELECT ticker, day, bar_no, min(time_ns) AS start_ns, max(time_ns) AS end_ns,
       arg_min(price, trade_no) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, trade_no) AS close, sum(size)::BIGINT AS volume,
       sum(price * size) / sum(size) AS vwap, count(*) AS count
FROM numbered
GROUP BY ticker, day, bar_no
