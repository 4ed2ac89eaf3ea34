-- uses: flagged_trades
SELECT day,
       CASE WHEN correction <> 0 THEN 'corrected' WHEN price = 0 THEN 'zero_price'
            WHEN size = 0 THEN 'zero_size' WHEN NOT intraday THEN 'condition'
            WHEN NOT daily THEN 'extended_hours' ELSE 'eligible' END AS reason,
       count(*) AS trade_count, sum(size)::BIGINT AS volume, count(DISTINCT ticker) AS ticker_count
FROM flagged_trades
GROUP BY day, reason
