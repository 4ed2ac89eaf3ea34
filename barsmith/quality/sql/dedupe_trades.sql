-- uses: flagged_trades
SELECT ticker, time_ns, sequence_number, file_date, correction, price, size,
       count(*) OVER trade AS copies,
       count(DISTINCT (price, size, correction)) OVER trade > 1 AS amended
FROM flagged_trades
WINDOW trade AS (PARTITION BY ticker, time_ns, sequence_number)
QUALIFY row_number() OVER (trade ORDER BY file_date DESC, correction DESC, price DESC, size DESC) = 1
