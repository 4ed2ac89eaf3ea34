-- uses: flagged_trades
WITH triples AS (
    SELECT ticker, month_key,
           (micros - lag(micros) OVER in_day) * (lead(micros) OVER in_day - micros) AS product
    FROM (SELECT *, round(price * 1e6)::HUGEINT AS micros FROM flagged_trades WHERE daily AND price > 0)
    WINDOW in_day AS (PARTITION BY ticker, day ORDER BY trade_no)
)
SELECT ticker, month_key, count(product) AS triples, sum(product) / 1e12 / count(product) AS mean_product,
       if(mean_product < 0, 2 * sqrt(abs(mean_product)), NULL) AS spread
FROM triples
GROUP BY ticker, month_key
HAVING count(product) >= 10
