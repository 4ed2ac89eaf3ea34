-- uses: flagged_trades
WITH verdicts AS (
    SELECT ticker, exchange, id,
           timezone('America/New_York', to_timestamp(time_ns // 1000000000))::DATE AS day,
           bool_or(correction IN (10, 11)) AS voided,
           last(price ORDER BY time_ns, sequence_number, file_date, price, size) AS new_price,
           last(size ORDER BY time_ns, sequence_number, file_date, price, size) AS new_size
    FROM trade_corrections
    GROUP BY ALL
)
SELECT ticker, time_ns, id, if(voided, 'cancelled', 'amended') AS outcome,
       price AS old_price, size AS old_size,
       if(voided, price, new_price) AS price, if(voided, size, new_size) AS size,
       NOT voided AND new_price <> 0 AND new_size <> 0 AND NOT list_has_any(
           conditions, [10, 12, 15, 16, 17, 18, 19, 21, 22, 23, 24, 29, 30, 33, 38, 40, 46, 52, 53]
       ) AS update_day
FROM flagged_trades JOIN verdicts USING (ticker, exchange, id, day)
