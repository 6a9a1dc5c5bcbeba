-- The entry-page funnel of each team's profile.
-- uses: flat_hits
WITH judged AS (
    SELECT *,
        list_contains(universes, univers_affichage) AND list_contains(sub_universes, sous_univers) AS fits,
        len([marker FOR marker IN progress_markers IF contains(type_page, marker)]) > 0 AS progresses,
        event_name = conversion_event AND (transaction_id IS NOT NULL OR NOT needs_transaction) AS converts,
        list_max([e.value.string_value FOR e IN event_params IF e.key = split_key]) AS split
    FROM flat_hits, funnel_settings
    WHERE session_key IS NOT NULL AND event_date IS NOT NULL
), seen AS (
    SELECT
        profile, min_sessions, session_key, event_date,
        first(page ORDER BY event_timestamp, page NULLS FIRST) FILTER (fits) AS entry_page,
        first(split ORDER BY event_timestamp, split) FILTER (split IS NOT NULL) AS split_value,
        bool_or(fits AND progresses) AS progressed,
        bool_or(fits AND converts) AS converted
    FROM judged
    GROUP BY ALL
)
SELECT
    profile, event_date, entry_page, split_value,
    count(*) AS total_sessions,
    count(*) FILTER (progressed) AS progressed_sessions,
    count(*) FILTER (converted) AS converted_sessions,
    (20000 * converted_sessions + total_sessions) // (2 * total_sessions) / 100 AS conversion_rate
FROM seen
WHERE entry_page IS NOT NULL
GROUP BY profile, min_sessions, event_date, entry_page, split_value
HAVING total_sessions >= min_sessions
