-- uses: flagged_trades
SELECT ticker, tape, count(*) AS trade_count,
       count(*) FILTER (intraday) AS intraday_count, count(*) FILTER (daily) AS day_count,
       count(*) FILTER (sets_price) AS high_low_count, count(*) FILTER (sets_price) AS last_count,
       count(*) FILTER (adds_volume) AS volume_count
FROM flagged_trades
GROUP BY ticker, tape
