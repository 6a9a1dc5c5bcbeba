-- Each universe's ten best entry pages by the Wilson lower bound.
-- uses: tracked_sessions
WITH candidates AS (
    SELECT
        univers_affichage, sous_univers, entry_page,
        count(*) AS n, count(*) FILTER (is_converted) AS k, k / n AS p, 1.96::DOUBLE AS z,
        (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n) AS lower_bound
    FROM tracked_sessions
    WHERE entry_page IS NOT NULL
    GROUP BY univers_affichage, sous_univers, entry_page
    HAVING n >= 10 AND k > 0
)
SELECT
    univers_affichage, sous_univers,
    row_number() OVER (PARTITION BY univers_affichage, sous_univers ORDER BY lower_bound DESC, entry_page)::INT
        AS place,
    entry_page, n AS sessions, k AS converted_sessions, lower_bound
FROM candidates
QUALIFY place <= 10
