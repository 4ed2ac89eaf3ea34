-- uses: dated_daily_bars
SELECT ticker, day, close,
       if(count(*) OVER last_20 = 20, avg(close) OVER last_20, NULL) AS sma20,
       if(count(*) OVER last_50 = 50, avg(close) OVER last_50, NULL) AS sma50,
       sma20 + 2 * stddev_pop(close) OVER last_20 AS upper_band,
       sma20 - 2 * stddev_pop(close) OVER last_20 AS lower_band
FROM dated_daily_bars
WINDOW last_20 AS (PARTITION BY ticker ORDER BY day ROWS 19 PRECEDING),
       last_50 AS (PARTITION BY ticker ORDER BY day ROWS 49 PRECEDING)
