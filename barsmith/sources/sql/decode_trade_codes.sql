-- uses: flagged_trades
SELECT ticker, time_ns, sequence_number, ['A-NYSE', 'B-ARCA', 'C-NASD'][tape] AS tape_label,
       venue.label AS exchange_label, facility.label AS trf_label,
       [coalesce(labels[item], 'Unknown(' || item || ')') FOR item IN conditions] AS condition_names,
       conditions AS condition_codes
FROM (SELECT *, (SELECT map(list(code), list(label)) FROM condition_labels) AS labels FROM flagged_trades)
LEFT JOIN exchange_labels AS venue ON venue.code = exchange
LEFT JOIN exchange_labels AS facility ON facility.code = trf
