-- uses: daily_returns
WITH pairs AS (
    SELECT own.ticker, other.ticker AS peer, corr(own.daily_return, other.daily_return) AS correlation,
           count(*) AS common_days
    FROM daily_returns AS own JOIN daily_returns AS other USING (day)
    WHERE own.ticker <> other.ticker
    GROUP BY own.ticker, other.ticker
    HAVING common_days >= 30 AND min(own.daily_return) < max(own.daily_return)
       AND min(other.daily_return) < max(other.daily_return)
)
SELECT ticker,
       (row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 9) DESC, peer))::INTEGER AS place,
       peer, correlation, common_days
FROM pairs
QUALIFY place <= 5
