-- uses: flagged_trades
WITH versions AS (
    SELECT ticker, day, file_date AS known_from,
           lead(file_date) OVER (PARTITION BY ticker, day ORDER BY file_date) AS known_to
    FROM (SELECT DISTINCT ticker, day, file_date FROM flagged_trades WHERE daily)
)
SELECT ticker, day, known_from, known_to,
       arg_min(price, trade_no) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, trade_no) AS close, sum(size)::BIGINT AS volume,
       sum(price * size) / sum(size) AS vwap, count(*) AS count
FROM versions JOIN flagged_trades USING (ticker, day)
WHERE daily AND file_date <= known_from
GROUP BY ticker, day, known_from, known_to
