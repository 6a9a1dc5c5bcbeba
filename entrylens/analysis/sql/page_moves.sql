-- Each change of page within a session, numbered.
-- uses: session_hits
SELECT
    session_key, event_date,
    row_number() OVER (PARTITION BY session_key, event_date ORDER BY event_timestamp, page) AS move_number,
    page AS from_page, to_page
FROM (
    SELECT *, lead(page) OVER (PARTITION BY session_key, event_date ORDER BY event_timestamp, page) AS to_page
    FROM session_hits
    WHERE is_view AND page IS NOT NULL
)
WHERE page <> to_page
