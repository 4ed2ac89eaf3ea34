-- Live and consolidated minute bars as client text, with VWAP rounded from the exact quotient.
-- uses: minute_bars, consolidated_minute_bars
WITH bars AS (
    SELECT true AS live, * FROM minute_bars UNION ALL SELECT false, * FROM consolidated_minute_bars
), quotients AS (
    SELECT live, ticker, minute_start AS time,
           sum(round(price * 1e6)::HUGEINT * size) AS value, nullif(sum(size), 0) * 100 AS divisor
    FROM (SELECT *, unnest([true, false]) AS live FROM flagged_trades)
    WHERE intraday OR NOT live
    GROUP BY live, ticker, minute_start
), rounded AS (
    SELECT *, abs(value) // divisor AS whole, abs(value) % divisor * 2 AS twice_rest,
           whole + (twice_rest > divisor OR (twice_rest = divisor AND whole % 2 = 1))::INTEGER AS steps
    FROM quotients
), written AS (
    SELECT live, ticker, time, count, list_transform(
        [volume::DOUBLE, (sign(value) * steps)::DOUBLE / 1e4, open, close, high, low],
        lambda number: rtrim(rtrim(number::VARCHAR::DECIMAL(38, 20)::VARCHAR, '0'), '.')
    ) AS text
    FROM bars JOIN rounded USING (live, ticker, time)
)
SELECT live, ticker, text[1] AS volume, coalesce(text[2], 'null') AS vwap, text[3] AS open,
       text[4] AS close, text[5] AS high, text[6] AS low, epoch_ms(time) AS time_ms, count AS n
FROM written
