-- uses: venue_dictionary
SELECT ticker, time_ns, sequence_number, exchange, venue.* EXCLUDE (id, source_rows),
       facility.name AS trf_name
FROM trades
LEFT JOIN venue_dictionary AS venue ON venue.id = exchange
LEFT JOIN venue_dictionary AS facility ON facility.id = trf
