-- Each non-empty data record with its fields as text, and the reason if it is invalid.
WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1),
        lambda raw: CASE WHEN raw LIKE '"%"' THEN replace(raw[2:-2], '""', '"') ELSE raw END
    ) AS fields
    FROM ticker_lines
), headed AS (
    SELECT *, first(fields) OVER in_file AS names
    FROM split
    WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)
    QUALIFY row_number() OVER in_file > 1 AND line <> ''
), bound AS (
    SELECT *, map_from_entries(list_transform(
        list_distinct(names), lambda name: (name, nullif(fields[list_position(names, name)], ''))
    )) AS field
    FROM headed
), typed AS (
    SELECT *,
           try_cast(regexp_extract(file_name, '(^|/)(\d{4}-\d\d-\d\d)\.csv$', 2) AS DATE) AS snapshot_date,
           try_cast(regexp_extract(field['sic_code'], '^\d+$') AS USMALLINT) AS sic_code,
           try_cast(regexp_extract(field['total_employees'], '^\d+$') AS UINTEGER) AS total_employees,
           try_strptime(
               regexp_extract(
                   regexp_replace(field['list_date'], '^(\d{4}-\d\d-\d\d)[T ]\d\d:\d\d:\d\dZ?$', '\1'),
                   '^(\d{4}[-/]\d\d[-/]\d\d|\d{8}|\d\d [A-Z][a-z]{2} \d{4})$'
               ),
               ['%Y-%m-%d', '%Y/%m/%d', '%Y%m%d', '%d %b %Y']
           )::DATE AS list_date,
           list_transform(
               [field['share_class_shares_outstanding'], field['weighted_shares_outstanding']],
               lambda text: text IS NULL OR (
                   regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                   AND isfinite(try_cast(text AS DOUBLE)) IS TRUE
               )
           ) AS shares_valid
    FROM bound
)
SELECT *, CASE
    WHEN snapshot_date IS NULL THEN 'file_name'
    WHEN len(fields) <> len(names) THEN 'field_count'
    WHEN field['sic_code'] IS NOT NULL AND sic_code IS NULL THEN 'sic_code'
    WHEN field['total_employees'] IS NOT NULL AND total_employees IS NULL THEN 'total_employees'
    WHEN field['list_date'] IS NOT NULL AND list_date IS NULL THEN 'list_date'
    WHEN NOT shares_valid[1] THEN 'share_class_shares_outstanding'
    WHEN NOT shares_valid[2] THEN 'weighted_shares_outstanding'
END AS reason
FROM typed
