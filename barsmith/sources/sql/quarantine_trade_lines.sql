-- uses: checked_trade_lines
SELECT file_name, line_no, reason, line FROM checked_trade_lines WHERE reason IS NOT NULL
