-- uses: flagged_trades
WITH stepped AS (
    SELECT *, max(time_ns) OVER (
        PARTITION BY ticker, day ORDER BY sequence_number, time_ns ROWS UNBOUNDED PRECEDING
    ) - time_ns AS step_back
    FROM flagged_trades
)
SELECT ticker, day, count(*) AS trade_count, count(*) - count(DISTINCT sequence_number) AS repeated,
       count(*) FILTER (step_back > 0) AS out_of_order, max(step_back) AS max_step_back_ns
FROM stepped
GROUP BY ticker, day
