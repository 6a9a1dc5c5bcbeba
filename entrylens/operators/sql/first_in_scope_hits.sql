-- Each session's first in-scope hit, without test visitors.
-- uses: session_hits
SELECT DISTINCT ON (session_key, event_date)
    session_key, event_date, event_timestamp, univers_affichage, sous_univers, demande_intention
FROM session_hits
WHERE in_scope AND NOT starts_with(user_pseudo_id, '00000')
ORDER BY event_timestamp, univers_affichage, sous_univers, demande_intention NULLS FIRST
