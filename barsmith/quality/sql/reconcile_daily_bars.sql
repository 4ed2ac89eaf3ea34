-- uses: daily_bars, daily_bars_from_minutes, consolidated_daily_bars
SELECT ticker, time::DATE AS day, d.close AS day_close, d.volume AS day_volume,
       i.close AS intra_close, i.volume AS intra_volume, c.close AS cons_close, c.volume AS cons_volume,
       CASE WHEN d.close IS NULL OR i.close IS NULL OR c.close IS NULL THEN 'missing'
            WHEN d.close <> i.close OR d.close <> c.close THEN 'close_differs'
            WHEN d.volume <> i.volume OR d.volume <> c.volume THEN 'volume_differs'
            ELSE 'equal' END AS status
FROM daily_bars AS d
FULL JOIN daily_bars_from_minutes AS i USING (ticker, time)
FULL JOIN consolidated_daily_bars AS c USING (ticker, time)
