-- Sessions by their first and last tracking code.
-- uses: session_hits
SELECT
    codes[1] AS first_id_tracking, codes[-1] AS last_id_tracking,
    count(*) AS sessions,
    count(*) FILTER (list_unique(codes) > 1) AS multi_code_sessions,
    count(*) FILTER (converted) AS converted_sessions
FROM (
    SELECT
        list(id_tracking ORDER BY event_timestamp, id_tracking) FILTER (is_tracking) AS codes,
        bool_or(is_converting) AS converted
    FROM session_hits
    GROUP BY session_key, event_date
    HAVING bool_or(is_tracking)
)
GROUP BY ALL
