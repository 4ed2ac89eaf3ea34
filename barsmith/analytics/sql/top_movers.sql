-- uses: daily_returns
WITH candidates AS (
    SELECT ticker, day, bar.close, daily_return, volume
    FROM daily_returns JOIN dated_daily_bars AS bar USING (ticker, day)
), boards AS (
    SELECT *, 'gainers' AS board, daily_return AS merit FROM candidates WHERE daily_return > 0
    UNION ALL SELECT *, 'losers', -daily_return FROM candidates WHERE daily_return < 0
    UNION ALL SELECT *, 'active', volume FROM candidates
)
SELECT day, board,
       (row_number() OVER (PARTITION BY day, board ORDER BY merit DESC, ticker))::INTEGER AS place,
       ticker, close, daily_return, volume
FROM boards
QUALIFY place <= 10
