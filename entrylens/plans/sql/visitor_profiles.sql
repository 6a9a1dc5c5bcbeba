-- One row per visitor, over all sessions.
-- uses: all_sessions
SELECT
    user_pseudo_id,
    min(event_date) AS first_date,
    max(event_date) AS last_date,
    count(*) AS sessions,
    count(*) FILTER (is_converted) AS converted_sessions,
    sum(page_views)::BIGINT AS page_views,
    first(entry_page ORDER BY start_time, entry_page) FILTER (entry_page IS NOT NULL) AS first_entry_page,
    last(id_tracking ORDER BY start_time, id_tracking) FILTER (id_tracking IS NOT NULL) AS last_id_tracking
FROM all_sessions
GROUP BY ALL
