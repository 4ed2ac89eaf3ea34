-- uses: dated_daily_bars
WITH official AS (
    SELECT ticker, day,
           arg_min(price, trade_no) FILTER (list_contains(conditions, 16)) AS official_open,
           arg_max(price, trade_no) FILTER (list_contains(conditions, 15)) AS official_close
    FROM flagged_trades
    WHERE correction = 0 AND price > 0 AND list_has_any(conditions, [15, 16])
    GROUP BY ticker, day
)
SELECT official.*, open AS bar_open, close AS bar_close,
       open / official_open - 1 AS open_gap, close / official_close - 1 AS close_gap
FROM official LEFT JOIN dated_daily_bars USING (ticker, day)
