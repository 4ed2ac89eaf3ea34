WITH documents AS (
    SELECT response_id, json_extract(if(json_valid(body), body, '{}'), '$.results[*]') AS venues
    FROM exchange_responses
), elements AS (
    SELECT response_id, generate_subscripts(venues, 1) AS place, unnest(venues) AS venue FROM documents
)
SELECT response_id, place::INTEGER AS position, (venue ->> 'id')::BIGINT AS id,
       nullif(venue ->> 'acronym', '') AS acronym, nullif(venue ->> 'asset_class', '') AS asset_class,
       nullif(venue ->> 'locale', '') AS locale, nullif(venue ->> 'mic', '') AS mic,
       nullif(venue ->> 'name', '') AS name, nullif(venue ->> 'operating_mic', '') AS operating_mic,
       nullif(venue ->> 'participant_id', '') AS participant_id, nullif(venue ->> 'type', '') AS type,
       nullif(venue ->> 'url', '') AS url
FROM elements
