-- uses: dated_daily_bars
SELECT ticker, day, lag(day) OVER history AS prev_day, lag(close) OVER history AS prev_close, close,
       close / prev_close - 1 AS daily_return, open / prev_close - 1 AS overnight_return,
       close / open - 1 AS open_close_return
FROM dated_daily_bars
WHERE low > 0
WINDOW history AS (PARTITION BY ticker ORDER BY day)
QUALIFY prev_day IS NOT NULL
