-- Views, entrances, exits, bounces and time spent per page.
-- uses: session_hits
WITH ordered AS (
    SELECT page, row_number() OVER session = 1 AS is_first, lead(event_timestamp) OVER session - event_timestamp AS stay
    FROM (
        SELECT DISTINCT session_key, event_date, event_timestamp, page
        FROM session_hits
        WHERE is_view AND page IS NOT NULL
    )
    WINDOW session AS (PARTITION BY session_key, event_date ORDER BY event_timestamp, page)
)
SELECT
    page, count(*) AS page_views, count(*) FILTER (is_first) AS entrances, count(*) FILTER (stay IS NULL) AS exits,
    count(*) FILTER (is_first AND stay IS NULL) AS bounces, avg(stay) / 1e6 AS avg_seconds
FROM ordered
GROUP BY ALL
