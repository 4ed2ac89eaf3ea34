-- uses: daily_returns
WITH days AS (
    SELECT day, count(*) FILTER (bar.close > prev_close) AS advancers,
           count(*) FILTER (bar.close < prev_close) AS decliners,
           count(*) FILTER (bar.close = prev_close) AS unchanged,
           sum(if(bar.close > prev_close, volume, 0))::BIGINT AS up_volume,
           sum(if(bar.close < prev_close, volume, 0))::BIGINT AS down_volume
    FROM daily_returns JOIN dated_daily_bars AS bar USING (ticker, day)
    GROUP BY day
)
SELECT *, (sum(advancers - decliners) OVER (ORDER BY day))::BIGINT AS ad_line FROM days
