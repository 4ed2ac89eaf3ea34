-- uses: flagged_trades
WITH ticked AS (
    SELECT *, nullif(sign(price - lag(price) OVER (PARTITION BY ticker, day ORDER BY trade_no)), 0) AS tick
    FROM flagged_trades WHERE intraday
), sided AS (
    SELECT *, last_value(tick IGNORE NULLS) OVER (PARTITION BY ticker, day ORDER BY trade_no) AS side
    FROM ticked
)
SELECT ticker, minute_start AS time, sum(if(side = 1, size, 0))::BIGINT AS buy_volume,
       sum(if(side = -1, size, 0))::BIGINT AS sell_volume,
       sum(if(side IS NULL, size, 0))::BIGINT AS unsigned_volume,
       (sum(buy_volume - sell_volume) OVER (PARTITION BY ticker, day ORDER BY minute_start))::BIGINT
           AS net_flow
FROM sided
GROUP BY ticker, day, minute_start
