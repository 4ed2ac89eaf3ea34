-- uses: flagged_trades
SELECT period, ticker, date_trunc(period, day)::DATE AS period_start,
       arg_min(price, trade_no) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, trade_no) AS close, sum(size)::BIGINT AS volume,
       sum(price * size) / sum(size) AS vwap, count(*) AS count,
       count(DISTINCT day) AS trading_days
FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS period FROM flagged_trades WHERE daily)
GROUP BY period, ticker, period_start
