-- uses: judged_ticks
SELECT ticker, time_ns, sequence_number, price, size, median_price, neighbours
FROM judged_ticks
WHERE bad
