-- Each intraday-eligible trade with the median of its neighbours, and whether it is too far off.
-- uses: flagged_trades
WITH surrounded AS (
    SELECT *, list_sort(list(price) OVER (
        PARTITION BY ticker, day ORDER BY time_ns, sequence_number, price, size, daily
        ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING EXCLUDE CURRENT ROW
    )) AS around
    FROM flagged_trades WHERE intraday
)
SELECT *, (around[(len(around) + 1) // 2] + around[len(around) // 2 + 1]) / 2 AS median_price,
       len(around)::INTEGER AS neighbours,
       (neighbours >= 5 AND abs(price - median_price) > 0.1::DOUBLE * abs(median_price)) IS TRUE AS bad
FROM surrounded
