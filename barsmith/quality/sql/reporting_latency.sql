-- uses: flagged_trades
WITH ranked AS (
    SELECT *, row_number() OVER (venue_day ORDER BY latency) AS place,
           count(latency) OVER venue_day AS total
    FROM (SELECT *, time_ns - time_participant_ns AS latency FROM flagged_trades)
    WINDOW venue_day AS (PARTITION BY day, exchange)
)
SELECT day, exchange, count(*) AS trade_count, count(latency) AS measured,
       count(*) FILTER (latency < 0) AS negative_count,
       count(*) FILTER (latency > 10000000000) AS slow_count,
       min(latency) FILTER (place * 100 >= total * 50) AS p50_ns,
       min(latency) FILTER (place * 100 >= total * 99) AS p99_ns,
       max(latency) AS max_ns, max(time_ns - time_trf_ns) AS max_trf_ns
FROM ranked
GROUP BY day, exchange
