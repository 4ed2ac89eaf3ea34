-- uses: correlated_peers
WITH RECURSIVE mutual AS (
    SELECT own.ticker AS a, own.peer AS b
    FROM correlated_peers AS own
    JOIN correlated_peers AS other ON own.ticker = other.peer AND own.peer = other.ticker
    WHERE round(own.correlation, 9) >= 0.6
), reached AS (
    SELECT ticker, ticker AS member FROM daily_returns
    UNION
    SELECT ticker, b FROM reached JOIN mutual ON a = member
)
SELECT ticker, min(member) AS cluster_ticker, count(*) AS cluster_size,
       (SELECT count(*) FROM mutual WHERE a = ticker)::INTEGER AS links
FROM reached
GROUP BY ticker
