-- Sessions per day that reach each step after the one before.
-- uses: session_hits
WITH RECURSIVE reached AS (
    SELECT session_key, event_date, 1 AS step, min(event_timestamp) AS time, NULL::BIGINT AS wait
    FROM session_hits
    WHERE in_scope AND is_view
    GROUP BY session_key, event_date
    UNION ALL
    SELECT session_key, event_date, step + 1, min(event_timestamp), min(event_timestamp) - time
    FROM reached
    JOIN session_hits USING (session_key, event_date)
    WHERE in_scope AND event_timestamp >= time
        AND [is_view AND contains(type_page, 'configurateur'), is_view AND contains(type_page, 'tunnel'),
             is_converting][step]
    GROUP BY session_key, event_date, step, time
), counted AS (
    SELECT event_date, step, count(time) AS sessions, avg(wait) / 1e6 AS avg_seconds
    FROM (SELECT DISTINCT event_date, unnest([1, 2, 3, 4]) AS step FROM reached)
    LEFT JOIN reached USING (event_date, step)
    GROUP BY ALL
)
SELECT
    event_date, step, sessions,
    sessions / nullif(lag(sessions) OVER (PARTITION BY event_date ORDER BY step), 0) AS step_share,
    avg_seconds
FROM counted
