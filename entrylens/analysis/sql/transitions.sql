-- The navigation graph.
-- uses: page_moves
SELECT *, moves / sum(moves) OVER (PARTITION BY from_page) AS share
FROM (
    SELECT from_page, to_page, count(*) AS moves, count(DISTINCT (session_key, event_date)) AS sessions
    FROM page_moves
    GROUP BY ALL
)
