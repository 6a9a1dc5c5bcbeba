-- The distribution of pages seen up to the first purchase.
-- uses: tracked_sessions
SELECT *,
    sum(sessions) OVER (universe ORDER BY pages_before_purchase) / sum(sessions) OVER universe AS cumulative_share
FROM (
    SELECT univers_affichage, sous_univers, pages_before_purchase, count(*) AS sessions
    FROM tracked_sessions
    WHERE is_converted
    GROUP BY ALL
)
WINDOW universe AS (PARTITION BY univers_affichage, sous_univers)
