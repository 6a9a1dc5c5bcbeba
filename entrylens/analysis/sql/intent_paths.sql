-- Sessions by their first intent value and their first and last stated one.
-- uses: session_hits
SELECT
    intents[1] AS first_intent, stated[1] AS first_valid_intent, stated[-1] AS last_valid_intent,
    count(*) AS sessions, count(*) FILTER (converted) AS converted_sessions
FROM (
    SELECT
        list(intent ORDER BY event_timestamp, intent) FILTER (intent IS NOT NULL) AS intents,
        list(intent ORDER BY event_timestamp, intent) FILTER (intent <> 'nr') AS stated,
        bool_or(is_converting) AS converted
    FROM (SELECT *, demande_intention AS intent FROM session_hits)
    WHERE event_name IN ('debug', 'page_view', 'purchase')
    GROUP BY session_key, event_date
    HAVING count(intent) > 0
)
GROUP BY ALL
