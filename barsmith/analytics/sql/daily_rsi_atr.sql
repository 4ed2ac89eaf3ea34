-- uses: dated_daily_bars
WITH moves AS (
    SELECT ticker, day, count(*) OVER history AS place, [
        list(greatest(close - previous, 0)) OVER history,
        list(greatest(previous - close, 0)) OVER history,
        list(greatest(high, previous) - least(low, previous)) OVER history
    ] AS series
    FROM (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY day) AS previous FROM dated_daily_bars)
    WHERE previous IS NOT NULL
    WINDOW history AS (PARTITION BY ticker ORDER BY day)
), smoothed AS (
    SELECT ticker, day, list_transform(series, lambda past: list_reduce(
        [list_avg(past[:14])] || past[15:], lambda mean, latest: (13 * mean + latest) / 14
    )) AS means
    FROM moves WHERE place >= 14
)
SELECT ticker, day, 100 * means[1] / nullif(means[1] + means[2], 0) AS rsi, means[3] AS atr
FROM smoothed
