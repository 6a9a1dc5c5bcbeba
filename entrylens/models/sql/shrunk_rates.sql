-- Conversion rates pulled towards a beta prior that is fitted to the groups with at least ten sessions.
-- uses: tracked_sessions
WITH counted AS (
    SELECT entry_page, id_tracking, count(*) AS sessions, count(*) FILTER (is_converted) AS converted_sessions
    FROM tracked_sessions
    WHERE entry_page IS NOT NULL
    GROUP BY ALL
), belief AS (
    SELECT
        coalesce(avg(rate), 0) AS m,
        CASE WHEN count(DISTINCT rate) > 1 THEN greatest(m * (1 - m) / var_pop(rate) - 1, 0) ELSE 0 END AS s
    FROM (SELECT converted_sessions / sessions AS rate FROM counted WHERE sessions >= 10)
)
SELECT *, (SELECT 100 * (converted_sessions + s * m) / (sessions + s) FROM belief) AS shrunk_rate FROM counted
