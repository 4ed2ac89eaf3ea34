-- uses: daily_returns
SELECT ticker, day,
       if(min(market) OVER recent < max(market) OVER recent,
          regr_slope(daily_return, market) OVER recent, NULL) AS beta,
       avg(daily_return) OVER recent - beta * avg(market) OVER recent AS alpha
FROM (SELECT *, avg(daily_return) OVER (PARTITION BY day) AS market FROM daily_returns)
WINDOW recent AS (PARTITION BY ticker ORDER BY day ROWS 29 PRECEDING)
QUALIFY count(*) OVER recent = 30
