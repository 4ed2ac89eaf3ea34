-- uses: flagged_trades
SELECT 'trades' AS table_name, strftime(day, '%Y%m%d')::INTEGER AS partition_key,
       count(*) AS rows_before, count(*) AS rows_after, sum(size)::BIGINT AS volume
FROM flagged_trades GROUP BY day
UNION ALL
SELECT 'agg1m', month_key, count(DISTINCT (ticker, minute_start, file_date)),
       count(DISTINCT (ticker, minute_start)), sum(size)::BIGINT
FROM flagged_trades WHERE intraday GROUP BY month_key
UNION ALL
SELECT 'agg1d', year(day)::INTEGER, count(DISTINCT (ticker, day, file_date)),
       count(DISTINCT (ticker, day)), sum(size)::BIGINT
FROM flagged_trades WHERE daily GROUP BY year(day)
UNION ALL
SELECT 'tickers', year(snapshot_date)::INTEGER, count(*), count(*), NULL
FROM tickers GROUP BY year(snapshot_date)
