-- uses: minute_bar_text
SELECT * EXCLUDE (live) FROM minute_bar_text WHERE live
