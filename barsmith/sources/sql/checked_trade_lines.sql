-- Each non-empty data line with its fields as text, and the reason if it is invalid.
WITH split AS (
    SELECT *,
           string_split(line, '|') AS fields,
           string_split(first(line) OVER in_file, '|') AS names
    FROM trade_lines
    WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)
    QUALIFY row_number() OVER in_file > 1 AND line <> ''
), declared AS (
    SELECT ['sequence_number', 'tape', 'id', 'ticker', 'time', 'time_participant', 'time_trf',
            'price', 'size', 'conditions', 'correction', 'exchange', 'trf'] AS columns
), cells AS (
    SELECT *, coalesce(fields[list_position(names, name)], '') AS text
    FROM (SELECT *, unnest(columns) AS name FROM split, declared)
), judged AS (
    SELECT *, coalesce(CASE
        WHEN text = '' THEN name NOT IN ('tape', 'time', 'exchange')
        WHEN name = 'ticker' THEN true
        WHEN name = 'tape' THEN text IN ('1', '2', '3', 'A-NYSE', 'B-ARCA', 'C-NASD')
        WHEN name IN ('sequence_number', 'id') THEN number <= 18446744073709551615
        WHEN name = 'size' THEN number <= 4294967295
        WHEN name = 'correction' THEN number <= 255
        WHEN name = 'price' THEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(text AS DOUBLE))
        WHEN name = 'conditions' THEN regexp_full_match(text, '\[(\d+(,\d+)*)?\]')
            AND coalesce(list_max(try_cast(text AS DOUBLE[])), 0) <= 255
        WHEN name IN ('exchange', 'trf') THEN regexp_full_match(text, '[1-9]|1\d|20|21|62')
            OR text IN (SELECT label FROM exchange_labels)
        WHEN number IS NOT NULL THEN number <= 9223372036854775807
        ELSE regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,9})?')
            AND try_cast(text[:19] AS TIMESTAMP)::VARCHAR = text[:19]
            AND text[:4] BETWEEN '1970' AND '2261'
    END, false) AS valid
    FROM (SELECT *, try_cast(regexp_extract(text, '^\d+$') AS HUGEINT) AS number FROM cells)
)
SELECT file_name, line_no, line,
       map(list(name ORDER BY name), list(nullif(text, '') ORDER BY name)) AS field,
       CASE WHEN any_value(len(fields) <> len(names)) THEN 'field_count'
            ELSE arg_min(name, list_position(columns, name)) FILTER (NOT valid) END AS reason
FROM judged
GROUP BY file_name, line_no, line
