-- uses: flagged_trades
SELECT ticker, midnight AS time,
       arg_min(price, trade_no) FILTER (sets_price) AS open,
       max(price) FILTER (sets_price) AS high, min(price) FILTER (sets_price) AS low,
       arg_max(price, trade_no) FILTER (sets_price) AS close,
       sum(if(adds_volume, size, 0))::BIGINT AS volume,
       sum(price * size) / nullif(sum(size), 0) AS vwap, count(*) AS n
FROM flagged_trades
GROUP BY ticker, midnight
HAVING open <> 0 AND high <> 0 AND low <> 0 AND close <> 0
