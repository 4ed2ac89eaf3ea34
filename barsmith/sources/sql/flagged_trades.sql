-- Trades with their New York calendar keys and the verdict of each standard rule.
SELECT *,
       intraday AND NOT list_contains(conditions, 12) AS daily,
       wall_clock::DATE AS day,
       timezone('UTC', timezone('America/New_York', wall_clock::DATE::TIMESTAMP)) AS midnight,
       hour(wall_clock) * 60 + minute(wall_clock) - 570 AS minutes_from_open,
       strftime(wall_clock, '%Y%m')::INTEGER AS month_key
FROM (
    SELECT *,
           correction = 0 AND price <> 0 AND size <> 0 AND NOT list_has_any(
               conditions, [10, 15, 16, 17, 18, 19, 21, 22, 23, 24, 29, 30, 33, 38, 40, 46, 52, 53]
           ) AS intraday,
           NOT list_has_any(conditions, [2, 7, 15, 16, 20, 21, 29, 37, 52, 53]) AS sets_price,
           NOT list_has_any(conditions, [15, 16, 38]) AS adds_volume,
           make_timestamp(time_ns // 60000000000 * 60000000) AS minute_start,
           timezone('America/New_York', to_timestamp(time_ns // 1000000000)) AS wall_clock,
           row_number() OVER (ORDER BY time_ns, sequence_number, price, size) AS trade_no
    FROM (
        SELECT * REPLACE (coalesce(conditions, []) AS conditions, coalesce(correction, 0) AS correction)
        FROM trades
    )
)
