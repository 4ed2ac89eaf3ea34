-- uses: flagged_trades
SELECT day, file_date, (file_date - day)::INTEGER AS days_late, count(*) AS trade_count,
       sum(size)::BIGINT AS volume, any_value(known) AS completeness
FROM (SELECT *, cume_dist() OVER (PARTITION BY day ORDER BY file_date) AS known FROM flagged_trades)
GROUP BY day, file_date
