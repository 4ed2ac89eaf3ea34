-- uses: flagged_trades
WITH closes AS (
    SELECT ticker, day, minute_start, arg_max(price, trade_no) AS close
    FROM flagged_trades
    WHERE intraday AND minutes_from_open BETWEEN 0 AND 389
    GROUP BY ticker, day, minute_start
    HAVING min(price) > 0
), moves AS (
    SELECT *, ln(close / lag(close) OVER (PARTITION BY ticker, day ORDER BY minute_start)) AS change
    FROM closes
)
SELECT ticker, day, count(*) AS return_count, sqrt(sum(change * change)) AS realized_vol,
       max(abs(change)) AS max_move
FROM moves
WHERE change IS NOT NULL
GROUP BY ticker, day
