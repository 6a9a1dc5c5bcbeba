-- One row per entry of either bag, with a number for its hit.
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS hit FROM web_hits
), bags AS (
    SELECT *, 'event_params' AS bag, event_params AS entries FROM numbered
    UNION ALL
    SELECT *, 'user_properties', user_properties FROM numbered
)
SELECT
    hit, user_pseudo_id, event_timestamp, event_name, bag,
    (generate_subscripts(entries, 1) - 1)::INT AS entry_index, unnest(entries) AS entry
FROM bags
