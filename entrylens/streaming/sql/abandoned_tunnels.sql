-- Tunnel views that no further one and no purchase follows within 30 minutes.
-- uses: session_hits
WITH signals AS (
    SELECT *, in_scope AND is_view AND contains(type_page, 'tunnel') AS in_tunnel
    FROM session_hits
    WHERE in_tunnel OR is_converting
)
SELECT session_key, event_timestamp AS abandoned_at, min(type_page) AS type_page
FROM signals v
WHERE in_tunnel AND NOT EXISTS (
    SELECT 1 FROM signals later
    WHERE later.session_key = v.session_key
        AND later.event_timestamp BETWEEN v.event_timestamp AND v.event_timestamp + 1800000000
        AND (later.is_converting OR later.event_timestamp > v.event_timestamp)
)
GROUP BY ALL
