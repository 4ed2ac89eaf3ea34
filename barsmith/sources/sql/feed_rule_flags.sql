-- uses: flagged_trades
SELECT ticker, time_ns, sequence_number, tape, sets_price AS price_eligible,
       sets_price AND NOT list_has_any(conditions, if(tape = 1, [12, 13], [12])) AS update_high_low,
       sets_price AND NOT list_has_any(conditions, if(tape = 1, [10, 12, 13, 22], [12, 13, 32]))
           AS update_last,
       adds_volume AS update_volume
FROM flagged_trades
