-- Sessions per day by the first rule of the start funnel that drops them.
-- uses: start_sessions
WITH started AS (
    SELECT session_key, event_date, bool_or(event_name = 'session_start') AS has_start FROM session_hits GROUP BY ALL
), judged AS (
    SELECT event_date, a.is_converted,
        CASE
            WHEN starts_with(user_pseudo_id, '00000') THEN 'test_visitor'
            WHEN NOT has_start THEN 'no_start'
            WHEN a.univers_affichage IS NULL THEN 'out_of_scope'
            WHEN s.entry_page IS NULL THEN 'no_entry_page'
            WHEN s.id_tracking IS NULL THEN 'untracked'
            WHEN count(*) OVER same_group <= 20 THEN 'small_group'
            WHEN NOT bool_or(s.is_converted) OVER same_group THEN 'no_conversion'
            ELSE 'reported'
        END AS reason
    FROM all_sessions a
    JOIN started USING (session_key, event_date)
    LEFT JOIN start_sessions s USING (session_key, event_date)
    WINDOW same_group AS (PARTITION BY s.entry_page, event_date, s.univers_affichage, s.sous_univers, s.id_tracking)
)
SELECT event_date, reason, count(*) AS sessions, count(*) FILTER (is_converted) AS converted_sessions
FROM judged
GROUP BY ALL
