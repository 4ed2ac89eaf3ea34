-- uses: flagged_trades
WITH grid AS (
    SELECT *, unnest(range(0, 390, 5)) AS start
    FROM (SELECT DISTINCT ticker, day FROM flagged_trades WHERE intraday)
), measured AS (
    SELECT grid.*, arg_max(price, trade_no) AS close,
           coalesce(sum(size) FILTER (minutes_from_open >= start), 0)::BIGINT AS volume,
           count(*) FILTER (minutes_from_open >= start) AS count
    FROM grid
    LEFT JOIN (SELECT * FROM flagged_trades WHERE intraday) AS trade
        ON trade.ticker = grid.ticker AND trade.day = grid.day AND minutes_from_open < start + 5
    GROUP BY grid.ticker, grid.day, start
)
SELECT ticker, timezone('UTC', timezone('America/New_York', day + to_minutes(570 + start))) AS time,
       close, volume, count, count = 0 AND close IS NOT NULL AS filled
FROM measured
