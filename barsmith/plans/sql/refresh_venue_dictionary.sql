-- uses: exchange_json_to_csv
WITH entries AS (
    SELECT response_id, id, coalesce(min(label), min(name)) AS name
    FROM exchange_json_to_csv LEFT JOIN exchange_labels ON code = id AND label = name
    WHERE id IS NOT NULL
    GROUP BY response_id, id
), in_force AS (
    SELECT response_id, fetched_at, last_value(
        if(response_id IN (SELECT response_id FROM exchange_json_to_csv), response_id, NULL) IGNORE NULLS
    ) OVER (ORDER BY fetched_at, response_id) AS new_list
    FROM exchange_responses
), steps AS (
    SELECT *, lag(new_list) OVER (ORDER BY fetched_at, response_id) AS old_list FROM in_force
), earlier AS (
    SELECT steps.response_id, id, name FROM steps JOIN entries ON entries.response_id = old_list
), later AS (
    SELECT steps.response_id, id, name FROM steps JOIN entries ON entries.response_id = new_list
)
SELECT response_id, id,
       CASE WHEN earlier.id IS NULL THEN 'added' WHEN later.id IS NULL THEN 'removed'
            WHEN earlier.name IS DISTINCT FROM later.name THEN 'renamed' ELSE 'kept' END AS change,
       earlier.name AS old_name, later.name AS new_name
FROM earlier FULL JOIN later USING (response_id, id)
