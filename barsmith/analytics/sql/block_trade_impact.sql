-- uses: flagged_trades
WITH priced AS (SELECT * FROM flagged_trades WHERE intraday AND price > 0)
SELECT block.ticker, block.time_ns, block.sequence_number, block.price, block.size,
       arg_max(other.price, other.trade_no) FILTER (other.time_ns < block.time_ns) AS price_before,
       arg_max(other.price, other.trade_no) FILTER (other.time_ns <= block.time_ns + 60000000000)
           AS price_1m,
       arg_max(other.price, other.trade_no) FILTER (other.time_ns <= block.time_ns + 300000000000)
           AS price_5m,
       price_5m / price_before - 1 AS impact
FROM priced AS block JOIN priced AS other USING (ticker, day)
WHERE block.size >= 10000
GROUP BY block.trade_no, block.ticker, block.time_ns, block.sequence_number, block.price, block.size
