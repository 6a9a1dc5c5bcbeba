-- Orders of two to five page types that at least 5% of converted journeys hold.
-- uses: journeys
WITH RECURSIVE held AS (
    SELECT []::VARCHAR[] AS pattern, journey AS rest, is_converted FROM journeys
    UNION ALL
    SELECT list_append(pattern, rest[place]), rest[place + 1:], is_converted
    FROM (SELECT *, generate_subscripts(rest, 1) AS place FROM held WHERE len(pattern) < 5)
)
SELECT
    pattern, count(*) FILTER (is_converted) AS converted_sessions, count(*) AS sessions,
    (20000 * converted_sessions + sessions) // (2 * sessions) / 100 AS conversion_rate
FROM held
WHERE len(pattern) >= 2
GROUP BY pattern
HAVING converted_sessions > 0 AND converted_sessions * 20 >= (SELECT count(*) FROM journeys WHERE is_converted)
