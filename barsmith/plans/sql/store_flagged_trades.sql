-- uses: flagged_trades
SELECT ticker, time_ns, sequence_number, price, size, intraday AS update_intraday,
       daily AS update_day, minute_start, midnight AS day_start,
       strftime(day, '%Y%m%d')::INTEGER AS day_key
FROM flagged_trades
