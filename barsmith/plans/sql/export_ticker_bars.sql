-- uses: minute_bar_text
SELECT * EXCLUDE (live, ticker) FROM minute_bar_text WHERE NOT live AND ticker = 'A'
