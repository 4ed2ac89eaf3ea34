-- uses: flagged_trades
SELECT ticker, minute_start AS time, price AS close, (sum(size) OVER to_date)::BIGINT AS day_volume,
       sum(price * size) OVER to_date / sum(size) OVER to_date AS day_vwap,
       max(price) OVER to_date AS day_high, min(price) OVER to_date AS day_low
FROM flagged_trades
WHERE intraday
WINDOW to_date AS (PARTITION BY ticker, day ORDER BY trade_no)
QUALIFY trade_no = max(trade_no) OVER (PARTITION BY ticker, minute_start)
