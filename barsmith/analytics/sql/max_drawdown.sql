-- uses: dated_daily_bars
WITH falls AS (
    SELECT ticker, day, close, max(close) OVER (PARTITION BY ticker ORDER BY day) AS peak,
           1 - close / peak AS depth
    FROM dated_daily_bars WHERE low > 0
), troughs AS (
    SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY depth DESC, day) = 1
)
SELECT trough.ticker, trough.depth AS max_drawdown,
       min(bar.day) FILTER (bar.close = trough.peak) AS peak_day,
       if(trough.depth > 0, trough.day, NULL) AS trough_day,
       min(bar.day) FILTER (bar.day > trough.day AND bar.close >= trough.peak) AS recovery_day
FROM troughs AS trough LEFT JOIN falls AS bar ON bar.ticker = trough.ticker AND trough.depth > 0
GROUP BY trough.ticker, trough.depth, trough.day
