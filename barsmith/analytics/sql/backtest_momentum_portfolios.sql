-- uses: split_adjusted_bars
WITH weekly AS (
    SELECT ticker, date_trunc('week', day)::DATE AS week_start,
           arg_min(open, day) AS open, arg_max(close, day) AS close
    FROM split_adjusted_bars
    WHERE low > 0
    GROUP BY ALL
), candidates AS (
    SELECT near.ticker, near.week_start + 7 AS week_start, round(near.close / far.close, 9) AS signal,
           coalesce(held.close / held.open - 1, 0) AS earning
    FROM weekly AS near
    JOIN weekly AS far ON far.ticker = near.ticker AND far.week_start = near.week_start - 28
    LEFT JOIN weekly AS held ON held.ticker = near.ticker AND held.week_start = near.week_start + 7
    WHERE near.week_start + 7 IN (SELECT week_start FROM weekly)
), holdings AS (
    SELECT *, (1 + 5 * (row_number() OVER (PARTITION BY week_start ORDER BY signal, ticker) - 1)
               // count(*) OVER (PARTITION BY week_start))::INTEGER AS quintile
    FROM candidates
), weeks AS (
    SELECT now.week_start, now.quintile, count(*) AS members, avg(now.earning) AS week_return,
           avg((earlier.ticker IS NULL)::INTEGER) AS turnover
    FROM holdings AS now
    LEFT JOIN holdings AS earlier ON earlier.ticker = now.ticker
        AND earlier.quintile = now.quintile AND earlier.week_start = now.week_start - 7
    GROUP BY ALL
)
SELECT *, product(1 + week_return) OVER (PARTITION BY quintile ORDER BY week_start) AS equity FROM weeks
