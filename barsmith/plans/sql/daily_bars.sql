-- uses: dated_daily_bars
SELECT * EXCLUDE (day) FROM dated_daily_bars
