-- The start funnel's conversions over all days together.
-- uses: start_sessions
SELECT
    entry_page, id_tracking, univers_affichage, sous_univers,
    count(*) AS converted_sessions,
    count(*) FILTER (is_user_logged) AS logged_converted_sessions,
    count(*) FILTER (NOT is_user_logged) AS unlogged_converted_sessions,
    min(page_views) AS min_pages_to_conversion,
    max(page_views) AS max_pages_to_conversion,
    (200 * sum(page_views) + count(page_views)) // (2 * count(page_views)) / 100 AS avg_pages_to_conversion
FROM start_sessions
WHERE is_converted
GROUP BY ALL
