-- uses: checked_ticker_lines
SELECT file_name, line_no, reason, line FROM checked_ticker_lines WHERE reason IS NOT NULL
