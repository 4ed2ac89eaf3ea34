-- uses: flagged_trades, venue_dictionary
SELECT day, tape, exchange, name, count(*) AS trade_count, sum(size)::BIGINT AS volume,
       sum(price * size) AS notional,
       sum(size) / nullif(sum(sum(size)) OVER (PARTITION BY day, tape), 0) AS volume_share
FROM flagged_trades LEFT JOIN venue_dictionary ON venue_dictionary.id = exchange
WHERE adds_volume
GROUP BY day, tape, exchange, name
