-- The funnel for every subset of day, universe and device.
-- uses: all_sessions
SELECT
    grouping(event_date, univers_affichage, device)::INT AS rolled_up, event_date, univers_affichage, device,
    count(*) AS sessions,
    count(*) FILTER (is_user_logged) AS logged_sessions,
    count(*) FILTER (is_progressed) AS progressed_sessions,
    count(*) FILTER (is_converted) AS converted_sessions,
    count(DISTINCT user_pseudo_id) AS visitors,
    (20000 * converted_sessions + sessions) // (2 * sessions) / 100 AS conversion_rate
FROM all_sessions
GROUP BY CUBE (event_date, univers_affichage, device)
HAVING sessions > 0
