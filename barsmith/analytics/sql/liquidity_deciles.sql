-- uses: daily_returns
WITH months AS (
    SELECT strftime(day, '%Y%m')::INTEGER AS month_key, ticker, count(*) AS return_count,
           avg(vwap * volume) AS mean_notional,
           avg(abs(daily_return) / (vwap * volume) ORDER BY day) AS illiquidity
    FROM daily_returns JOIN dated_daily_bars USING (ticker, day)
    GROUP BY month_key, ticker
    HAVING return_count >= 5
)
SELECT *, row_number() OVER (PARTITION BY month_key ORDER BY illiquidity, ticker) AS place,
       (1 + 10 * (place - 1) // count(*) OVER (PARTITION BY month_key))::INTEGER AS decile
FROM months
