-- uses: flagged_trades
WITH carried AS (
    SELECT tape, size, day, tape_trades, unnest(list_distinct(conditions)) AS code
    FROM (SELECT *, count(*) OVER (PARTITION BY tape) AS tape_trades FROM flagged_trades)
)
SELECT tape, carried.code, coalesce(any_value(label), 'Unknown(' || carried.code || ')') AS label,
       count(*) AS trade_count, sum(size)::BIGINT AS volume, count(*) / tape_trades AS trade_share,
       min(day) AS first_day, max(day) AS last_day
FROM carried LEFT JOIN condition_labels ON condition_labels.code = carried.code
GROUP BY tape, tape_trades, carried.code
