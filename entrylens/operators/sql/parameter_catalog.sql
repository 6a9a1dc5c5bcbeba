-- The keys that each event carries.
-- uses: bag_entries
WITH counted AS (
    SELECT *,
        entry.key AS param_key, entry.value.string_value AS text,
        count(*) OVER (PARTITION BY hit, bag, entry.key) AS in_hit,
        count(*) OVER (PARTITION BY bag, event_name, entry.key, entry.value.string_value) AS with_text
    FROM bag_entries
    WHERE entry.key IS NOT NULL
)
SELECT
    bag, event_name, param_key,
    count(*) AS entries,
    count(DISTINCT hit) AS hits,
    count(DISTINCT hit) FILTER (in_hit > 1) AS repeating_hits,
    count(text) AS string_entries,
    count(entry.value.int_value) AS int_entries,
    count(DISTINCT text) AS distinct_strings,
    first(text ORDER BY with_text DESC, text) FILTER (text IS NOT NULL) AS top_string,
    hits / any_value(event_hits) AS coverage
FROM counted
JOIN (SELECT event_name, count(*) AS event_hits FROM web_hits GROUP BY ALL) USING (event_name)
GROUP BY bag, event_name, param_key
