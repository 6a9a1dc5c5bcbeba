-- Each entry page's figures over a day and the six before it.
-- uses: all_sessions
SELECT
    d.entry_page, d.event_date, d.sessions,
    count(*) AS sessions_7d,
    count(*) FILTER (is_converted) AS converted_7d,
    count(DISTINCT user_pseudo_id) AS visitors_7d,
    (20000 * converted_7d + sessions_7d) // (2 * sessions_7d) / 100 AS conversion_rate_7d
FROM (SELECT entry_page, event_date, count(*) AS sessions FROM all_sessions GROUP BY ALL) d
JOIN all_sessions s ON s.entry_page = d.entry_page AND s.event_date BETWEEN d.event_date - 6 AND d.event_date
GROUP BY d.entry_page, d.event_date, d.sessions
