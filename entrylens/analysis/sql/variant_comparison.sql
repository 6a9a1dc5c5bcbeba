-- Where the two session tables disagree, per day.
-- uses: start_sessions, tracked_sessions
WITH matched AS (
    SELECT event_date, s, t, s.is_converted IS NOT NULL AND t.is_converted IS NOT NULL AS shared
    FROM start_sessions s
    FULL JOIN tracked_sessions t USING (session_key, event_date)
)
SELECT
    event_date,
    count(*) FILTER (shared) AS shared_sessions,
    count(*) FILTER (t.is_converted IS NULL) AS start_only,
    count(*) FILTER (s.is_converted IS NULL) AS tracked_only,
    count(*) FILTER (shared AND s.entry_page IS DISTINCT FROM t.entry_page) AS entry_page_differs,
    count(*) FILTER (s.is_user_logged <> t.is_user_logged) AS logged_differs,
    count(*) FILTER (s.is_progressed <> t.is_progressed) AS progressed_differs,
    count(*) FILTER (shared AND s.page_views IS DISTINCT FROM t.page_views) AS page_views_differ
FROM matched
GROUP BY ALL
