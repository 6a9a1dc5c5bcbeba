-- The conversion share of the sessions that saw each page before buying, relative to that of all sessions.
-- uses: all_sessions
SELECT
    page, count(*) AS sessions,
    count(*) FILTER (is_converted) AS converted_sessions,
    count(*) FILTER (is_converted AND entry_page <> page) AS assisted_sessions,
    converted_sessions / sessions / (SELECT nullif(avg(is_converted::INT), 0) FROM all_sessions) AS lift
FROM (
    SELECT DISTINCT session_key, event_date, page, entry_page, is_converted
    FROM session_hits
    JOIN all_sessions USING (session_key, event_date)
    WHERE is_view AND page IS NOT NULL AND (NOT is_converted OR event_timestamp <= purchase_time)
)
GROUP BY page
HAVING sessions >= 10
