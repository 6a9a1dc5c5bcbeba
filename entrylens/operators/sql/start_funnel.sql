-- The start funnel of every day. Rounding half up is done in integers: (2 * a + b) // (2 * b).
-- uses: start_sessions
SELECT
    entry_page, event_date, univers_affichage, sous_univers, id_tracking,
    count(*) AS total_sessions,
    count(*) FILTER (is_user_logged) AS logged_sessions,
    count(*) FILTER (is_progressed) AS progressed_sessions,
    count(*) FILTER (is_converted) AS converted_sessions,
    count(*) FILTER (is_converted AND is_user_logged) AS logged_converted_sessions,
    (200 * sum(page_views) + count(page_views)) // (2 * count(page_views)) / 100 AS average_pages_per_session,
    min(buyer_pages) AS min_pages_to_conversion,
    max(buyer_pages) AS max_pages_to_conversion,
    (200 * sum(buyer_pages) + count(buyer_pages)) // (2 * count(buyer_pages)) / 100 AS avg_pages_to_conversion,
    (2000 * progressed_sessions + total_sessions) // (2 * total_sessions) / 10 AS progression_rate,
    (2000 * converted_sessions + total_sessions) // (2 * total_sessions) / 10 AS conversion_rate
FROM (SELECT *, CASE WHEN is_converted THEN page_views END AS buyer_pages FROM start_sessions)
WHERE entry_page IS NOT NULL AND id_tracking IS NOT NULL
GROUP BY entry_page, event_date, univers_affichage, sous_univers, id_tracking
HAVING total_sessions > 20 AND converted_sessions > 0
