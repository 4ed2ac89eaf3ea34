WITH files AS (
    SELECT 'trades' AS source, file_name, '|' AS separator, list(line ORDER BY line_no) AS lines,
           ['sequence_number', 'tape', 'id', 'ticker', 'time', 'time_participant', 'time_trf',
            'price', 'size', 'conditions', 'correction', 'exchange', 'trf'] AS declared
    FROM trade_lines GROUP BY file_name
    UNION ALL
    SELECT 'tickers', file_name, ',', list(line ORDER BY line_no),
           ['ticker', 'name', 'primary_exchange', 'type', 'cik', 'composite_figi',
            'share_class_figi', 'phone_number', 'description', 'sic_code', 'ticker_root',
            'homepage_url', 'total_employees', 'list_date', 'share_class_shares_outstanding',
            'weighted_shares_outstanding']
    FROM ticker_lines GROUP BY file_name
), headers AS (
    SELECT *, string_split(lines[1], separator) AS names FROM files
), placed AS (
    SELECT *, [list_position(names, name) FOR name IN declared IF list_contains(names, name)] AS places
    FROM headers
)
SELECT source, file_name,
       [name FOR name IN declared IF NOT list_contains(names, name)] AS missing_columns,
       [name FOR name IN names IF NOT list_contains(declared, name)] AS unknown_columns,
       places <> list_sort(places) AS reordered,
       len([line FOR line IN lines[2:] IF line <> '']) AS data_lines
FROM placed
