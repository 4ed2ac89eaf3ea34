-- uses: flagged_trades
WITH regular AS (
    SELECT ticker, size, minutes_from_open // 30 AS own_slot, unnest(range(13))::INTEGER AS slot
    FROM flagged_trades WHERE intraday AND minutes_from_open BETWEEN 0 AND 389
)
SELECT ticker, slot, sum(if(own_slot = slot, size, 0))::BIGINT AS volume,
       volume / sum(size) AS volume_share,
       sum(if(own_slot <= slot, size, 0)) / sum(size) AS cumulative_share
FROM regular
GROUP BY ticker, slot
