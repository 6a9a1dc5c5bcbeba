-- Sessions with a tracking hit and an in-scope hit among their tracking, page and purchase events.
-- uses: session_hits
WITH kept AS (
    SELECT *, min(event_timestamp) FILTER (is_converting) OVER (PARTITION BY session_key, event_date) AS bought_at
    FROM session_hits
    WHERE event_name IN ('debug', 'page_view', 'purchase')
), summed AS (
    SELECT
        session_key, event_date,
        first([page, univers_affichage, sous_univers, type_page]
              ORDER BY event_timestamp, page NULLS FIRST, univers_affichage, sous_univers, type_page NULLS FIRST)
            FILTER (in_scope) AS entry,
        first([id_tracking, page] ORDER BY event_timestamp, id_tracking, page NULLS FIRST) FILTER (is_tracking) AS code,
        first(demande_intention ORDER BY demande_intention = 'nr', event_timestamp, demande_intention)
            FILTER (demande_intention IS NOT NULL) AS demande_intention,
        bool_or(is_logged AND in_scope) AS is_user_logged,
        bool_or(is_progress AND in_scope) AS is_progressed,
        bool_or(is_converting) AS is_converted,
        count(*) FILTER (is_view AND in_scope) AS page_views,
        count(DISTINCT page_location) FILTER (is_view AND in_scope) AS unique_page_views,
        count(*) FILTER (is_view AND in_scope AND event_timestamp <= bought_at) AS pages_before_purchase
    FROM kept
    GROUP BY session_key, event_date
    HAVING bool_or(in_scope) AND bool_or(is_tracking)
)
SELECT
    session_key, event_date, entry[1] AS entry_page, entry[2] AS univers_affichage, entry[3] AS sous_univers,
    entry[4] AS type_page, code[1] AS id_tracking, code[2] AS id_tracking_page,
    * EXCLUDE (session_key, event_date, entry, code)
FROM summed
