-- uses: daily_returns, merged_snapshots
WITH sectors AS (
    SELECT sic_code // 100 AS sector, day, count(*) AS members,
           sum(shares * prev_close * daily_return) / sum(shares * prev_close) AS sector_return
    FROM daily_returns
    ASOF JOIN merged_snapshots AS known
        ON known.ticker = daily_returns.ticker AND prev_day >= snapshot_date
    GROUP BY sector, day, shares > 0
    HAVING sector IS NOT NULL AND min(shares) > 0
)
SELECT *, 100 * product(1 + sector_return) OVER (PARTITION BY sector ORDER BY day) AS index_level
FROM sectors
