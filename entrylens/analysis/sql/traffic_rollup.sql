-- The start funnel's traffic, with no group left out.
-- uses: start_sessions
SELECT
    entry_page, event_date, univers_affichage, sous_univers, id_tracking,
    count(*) AS total_sessions,
    count(*) FILTER (is_user_logged) AS logged_sessions,
    count(*) FILTER (NOT is_user_logged) AS unlogged_sessions,
    count(*) FILTER (is_progressed) AS progressed_sessions,
    (200 * sum(page_views) + count(page_views)) // (2 * count(page_views)) / 100 AS average_pages_per_session
FROM start_sessions
GROUP BY ALL
