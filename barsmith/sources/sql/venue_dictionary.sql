-- One row per venue id: the one named like the id's label, or else the smallest.
SELECT venue.*, count(*) OVER (PARTITION BY id) AS source_rows
FROM (SELECT id, nullif(COLUMNS(* EXCLUDE id), '') FROM exchanges) AS venue
LEFT JOIN exchange_labels ON code = id AND label = name
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY label, name, acronym, asset_class, locale, mic, operating_mic, participant_id, type, url
) = 1
