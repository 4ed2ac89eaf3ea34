-- uses: flagged_trades
WITH listed AS (SELECT DISTINCT snapshot_date AS day, ticker FROM tickers)
SELECT day, ticker, 'unlisted' AS status, count(*) AS trade_count, sum(size)::BIGINT AS volume
FROM flagged_trades ANTI JOIN listed USING (day, ticker)
WHERE day IN (SELECT day FROM listed)
GROUP BY day, ticker
UNION ALL
SELECT day, ticker, 'silent', 0, 0 FROM listed ANTI JOIN flagged_trades USING (day, ticker)
