-- Each day's hits and archived sessions after the shards before 1 April 2024 have expired.
-- uses: start_sessions, tracked_sessions
WITH days AS (
    SELECT date_text, event_date, (event_date < DATE '2024-04-01') IS TRUE AS expired, count(*) AS stored
    FROM flat_hits
    GROUP BY ALL
), archived AS (
    SELECT event_date, is_converted, true AS is_start FROM start_sessions
    UNION ALL
    SELECT event_date, is_converted, false FROM tracked_sessions
)
SELECT
    date_text AS event_date, expired, if(expired, stored, 0) AS deleted_hits, if(expired, 0, stored) AS hits,
    count(*) FILTER (is_start) AS start_sessions,
    count(*) FILTER (is_start AND is_converted) AS start_converted,
    count(*) FILTER (NOT is_start) AS tracked_sessions,
    count(*) FILTER (NOT is_start AND is_converted) AS tracked_converted
FROM days LEFT JOIN archived ON expired AND archived.event_date = days.event_date
GROUP BY date_text, expired, stored
