-- uses: flagged_trades
SELECT ticker, day,
       CASE WHEN minutes_from_open < 0 THEN 'pre' WHEN minutes_from_open < 390 THEN 'regular'
            ELSE 'post' END AS session,
       arg_min(price, trade_no) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, trade_no) AS close, sum(size)::BIGINT AS volume,
       sum(price * size) / sum(size) AS vwap, count(*) AS count
FROM flagged_trades
WHERE intraday
GROUP BY ALL
