-- uses: minute_bars
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT ticker, time, close, row_number() OVER (PARTITION BY ticker ORDER BY time) AS place
    FROM minute_bars
), averaged AS (
    SELECT *, close AS ema12, close AS ema26, 0::DOUBLE AS signal FROM numbered WHERE place = 1
    UNION ALL
    SELECT * REPLACE (signal + (fast - slow - signal) * 2 / 10 AS signal)
    FROM (
        SELECT bar.*, ema12 + (bar.close - ema12) * 2 / 13 AS fast,
               ema26 + (bar.close - ema26) * 2 / 27 AS slow, signal
        FROM averaged
        JOIN numbered AS bar ON bar.ticker = averaged.ticker AND bar.place = averaged.place + 1
    )
)
SELECT ticker, time, close, ema12, ema26, ema12 - ema26 AS macd, signal FROM averaged
