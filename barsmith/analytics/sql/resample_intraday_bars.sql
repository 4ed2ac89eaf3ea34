-- uses: flagged_trades
WITH widened AS (
    SELECT *, time_bucket(to_minutes(width_minutes), minute_start) AS start
    FROM (SELECT *, unnest([5, 15, 60]) AS width_minutes FROM flagged_trades WHERE intraday)
)
SELECT width_minutes, ticker, start AS time,
       arg_min(price, trade_no) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, trade_no) AS close, sum(size)::BIGINT AS volume,
       sum(price * size) / sum(size) AS vwap, count(*) AS count
FROM widened
GROUP BY width_minutes, ticker, start
