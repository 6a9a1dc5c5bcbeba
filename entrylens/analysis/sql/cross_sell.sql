-- Sessions by the universe that they entered and that of their first purchase.
-- uses: all_sessions
WITH bought AS (
    SELECT DISTINCT ON (session_key, event_date)
        session_key, event_date, univers_affichage AS bought_univers, sous_univers AS bought_sous_univers
    FROM session_hits
    WHERE is_converting
    ORDER BY event_timestamp, univers_affichage, sous_univers
)
SELECT *, sessions / sum(sessions) OVER (PARTITION BY univers_affichage, sous_univers) AS share
FROM (
    SELECT univers_affichage, sous_univers, bought_univers, bought_sous_univers, count(*) AS sessions
    FROM all_sessions
    LEFT JOIN bought USING (session_key, event_date)
    WHERE univers_affichage IS NOT NULL
    GROUP BY ALL
)
