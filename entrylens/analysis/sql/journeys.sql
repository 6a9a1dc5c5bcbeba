-- Each session's page types in order of first view.
-- uses: all_sessions
SELECT
    session_key, event_date, list(type_page ORDER BY first_view, type_page) AS journey,
    count(*)::INT AS journey_length, is_converted
FROM (
    SELECT session_key, event_date, type_page, min(event_timestamp) AS first_view
    FROM session_hits
    WHERE is_view AND type_page IS NOT NULL
    GROUP BY ALL
)
JOIN all_sessions USING (session_key, event_date)
GROUP BY ALL
