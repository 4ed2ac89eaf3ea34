-- uses: flagged_trades
WITH sales AS (
    SELECT *, row_number() OVER (
        PARTITION BY ticker, day ORDER BY time_ns, sequence_number, price, size, only_if_unset
    ) AS place
    FROM (SELECT *, list_has_any(conditions, [10, 22, 32, 33]) AS only_if_unset FROM flagged_trades)
    WHERE correction = 0 AND price <> 0 AND sets_price
)
SELECT ticker, day, arg_max(price, place) AS last_price, max(time_ns) AS last_time_ns,
       count(*) AS updates
FROM sales
WHERE place = 1 OR NOT only_if_unset
GROUP BY ticker, day
