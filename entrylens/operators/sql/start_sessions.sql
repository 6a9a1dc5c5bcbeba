-- Sessions with a start event and an in-scope hit, without test visitors.
-- uses: all_sessions
WITH starts AS (
    SELECT DISTINCT ON (session_key, event_date)
        session_key, event_date, event_timestamp AS entry_time, page, page_location
    FROM session_hits
    WHERE event_name = 'session_start'
    ORDER BY event_timestamp, page NULLS FIRST, page_location
), viewed AS (
    SELECT session_key, event_date, count(page) AS urls FROM session_hits WHERE is_view GROUP BY ALL
)
SELECT
    session_key, event_date, entry_time, page AS entry_page, page_location AS entry_url, id_tracking,
    univers_affichage, sous_univers, is_user_logged, is_progressed, is_converted, urls AS page_views
FROM all_sessions
JOIN starts USING (session_key, event_date)
LEFT JOIN viewed USING (session_key, event_date)
WHERE univers_affichage IS NOT NULL AND NOT starts_with(user_pseudo_id, '00000')
