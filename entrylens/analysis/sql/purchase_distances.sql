-- The fewest moves from each page to one where purchases happen.
-- uses: transitions
WITH RECURSIVE reached(page, distance) USING KEY (page) AS (
    SELECT DISTINCT page, 0 FROM dated_hits WHERE is_converting AND page IS NOT NULL
    UNION ALL
    SELECT DISTINCT from_page, distance + 1
    FROM reached
    JOIN transitions ON to_page = page
    WHERE from_page NOT IN (SELECT page FROM recurring.reached)
)
SELECT page, distance, (
    SELECT min(to_page) FROM transitions JOIN reached next ON next.page = to_page
    WHERE from_page = here.page AND next.distance = here.distance - 1
) AS next_page
FROM (SELECT from_page AS page FROM transitions UNION SELECT to_page FROM transitions)
FULL JOIN reached here USING (page)
