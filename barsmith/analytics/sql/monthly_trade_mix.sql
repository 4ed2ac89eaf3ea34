-- uses: flagged_trades
SELECT CASE grouping(month_key, ticker) WHEN 0 THEN 'ticker' WHEN 1 THEN 'month' ELSE 'all' END AS level,
       month_key, ticker, count(*) AS trade_count, coalesce(sum(size), 0)::BIGINT AS volume,
       sum(if(trf IS NOT NULL, size, 0)) / nullif(volume, 0) AS off_exchange_share,
       sum(if(list_contains(conditions, 37), size, 0)) / nullif(volume, 0) AS odd_lot_share,
       sum(if(list_has_any(conditions, [12, 13]), size, 0)) / nullif(volume, 0) AS extended_share
FROM flagged_trades
WHERE adds_volume
GROUP BY ROLLUP (month_key, ticker)
