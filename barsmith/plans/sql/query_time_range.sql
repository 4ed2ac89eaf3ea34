-- uses: minute_bars, daily_bars, daily_bars_from_minutes
WITH stored AS (
    SELECT 'trades' AS table_name, ticker, time_ns, price, size AS volume, 1::BIGINT AS count FROM trades
    UNION ALL SELECT 'agg1m', ticker, epoch_ns(time), close, volume, count FROM minute_bars
    UNION ALL SELECT 'agg1d', ticker, epoch_ns(time), close, volume, count FROM daily_bars
    UNION ALL SELECT 'agg1d_intra', ticker, epoch_ns(time), close, volume, count FROM daily_bars_from_minutes
)
SELECT table_name, ticker, time_ns,
       timezone('America/New_York', to_timestamp(time_ns // 1000000000))::DATE AS day, price, volume, count
FROM stored
WHERE time_ns >= epoch_ns(TIMESTAMPTZ '2024-01-31 19:30:30 America/New_York')
  AND time_ns < epoch_ns(TIMESTAMPTZ '2024-02-07 10:00:30 America/New_York')
