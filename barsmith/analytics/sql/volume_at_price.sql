-- uses: flagged_trades
WITH levels AS (
    SELECT ticker, day, price, sum(size) AS shares,
           sum(sum(size)) OVER (PARTITION BY ticker, day ORDER BY price) AS at_or_below,
           sum(sum(size)) OVER (PARTITION BY ticker, day) AS total
    FROM flagged_trades WHERE daily GROUP BY ticker, day, price
)
SELECT ticker, day, count(*) AS price_levels, sum(shares)::BIGINT AS volume,
       first(price ORDER BY shares DESC, price) AS peak_price, max(shares)::BIGINT AS peak_volume,
       min(price) FILTER (at_or_below * 100 >= total * 15) AS p15_price,
       min(price) FILTER (at_or_below * 100 >= total * 50) AS p50_price,
       min(price) FILTER (at_or_below * 100 >= total * 85) AS p85_price
FROM levels
GROUP BY ticker, day
