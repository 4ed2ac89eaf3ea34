-- uses: dated_daily_bars, merged_snapshots
SELECT bar.ticker, day, close, volume, snapshot_date AS shares_date, shares,
       close * shares AS market_cap, volume / shares AS turnover
FROM dated_daily_bars AS bar
ASOF LEFT JOIN (SELECT * FROM merged_snapshots WHERE shares > 0) AS known
    ON known.ticker = bar.ticker AND day >= snapshot_date
