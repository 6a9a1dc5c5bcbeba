-- The tracked funnel of every day. Rounding half up is done in integers: (2 * a + b) // (2 * b).
-- uses: tracked_sessions
SELECT
    entry_page, event_date, univers_affichage, sous_univers, type_page, id_tracking, id_tracking_page,
    demande_intention,
    count(*) AS total_sessions,
    count(*) FILTER (is_user_logged) AS logged_sessions,
    count(*) FILTER (is_progressed) AS progressed_sessions,
    count(*) FILTER (is_converted) AS converted_sessions,
    count(*) FILTER (is_converted AND is_user_logged) AS logged_converted_sessions,
    (200 * sum(page_views) + total_sessions) // (2 * total_sessions) / 100 AS average_pages_per_session,
    (200 * sum(unique_page_views) + total_sessions) // (2 * total_sessions) / 100 AS average_unique_pages_per_session,
    min(buyer_pages) AS min_pages_to_conversion,
    max(buyer_pages) AS max_pages_to_conversion,
    (200 * sum(buyer_pages) + converted_sessions) // (2 * converted_sessions) / 100 AS avg_pages_to_conversion,
    (20000 * progressed_sessions + total_sessions) // (2 * total_sessions) / 100 AS progression_rate,
    (20000 * converted_sessions + total_sessions) // (2 * total_sessions) / 100 AS conversion_rate
FROM (SELECT *, CASE WHEN is_converted THEN pages_before_purchase END AS buyer_pages FROM tracked_sessions)
WHERE entry_page IS NOT NULL
GROUP BY
    entry_page, event_date, univers_affichage, sous_univers, type_page, id_tracking, id_tracking_page,
    demande_intention
HAVING total_sessions >= 10
