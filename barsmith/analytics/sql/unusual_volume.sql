-- uses: dated_daily_bars
SELECT ticker, day, close, volume, avg(volume) OVER recent AS average_volume,
       volume / average_volume AS ratio
FROM dated_daily_bars
WINDOW recent AS (PARTITION BY ticker ORDER BY day ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 20 AND volume * 20 >= 3 * sum(volume) OVER recent
