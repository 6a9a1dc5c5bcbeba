-- Session keys that occur on several days.
-- uses: all_sessions
SELECT
    session_key, min(event_date) AS first_date, max(event_date) AS last_date, count(*) AS day_count,
    sum(hits)::BIGINT AS hits, bool_or(is_converted) AS is_converted,
    count(*) FILTER (is_converted AND id_tracking IS NULL AND codes_so_far > 0) AS orphaned_conversions
FROM (
    SELECT *, count(id_tracking) OVER (PARTITION BY session_key ORDER BY event_date) AS codes_so_far
    FROM all_sessions
)
GROUP BY session_key
HAVING day_count > 1
