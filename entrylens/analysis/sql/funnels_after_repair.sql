-- Both funnels as published, and with the hits that lack a session id put in their visitor's latest session.
-- uses: both_funnels, repaired_sessions
WITH repaired_hits AS (
    SELECT hit.* REPLACE (
        CASE WHEN [e.value.int_value FOR e IN event_params IF e.key = 'ga_session_id'][1] IS NULL AND id IS NOT NULL
             THEN list_prepend(
                 {key: 'ga_session_id', value: {string_value: NULL, int_value: id, float_value: NULL, double_value: NULL}},
                 event_params)
             ELSE event_params END AS event_params)
    FROM web_hits hit
    LEFT JOIN (
        SELECT DISTINCT user_pseudo_id, event_timestamp, repaired_session_key[length(user_pseudo_id) + 2:]::BIGINT AS id
        FROM repaired_sessions
    ) USING (user_pseudo_id, event_timestamp)
), sides AS (
    SELECT false AS is_repaired, * FROM both_funnels
    UNION ALL
    SELECT true, * FROM (WITH web_hits AS (SELECT * FROM repaired_hits) SELECT * FROM (${both_funnels}))
)
SELECT
    variant, entry_page, event_date, univers_affichage, sous_univers, type_page, id_tracking, id_tracking_page,
    demande_intention,
    max(total_sessions) FILTER (NOT is_repaired) AS published_total_sessions,
    max(total_sessions) FILTER (is_repaired) AS repaired_total_sessions,
    max(logged_sessions) FILTER (NOT is_repaired) AS published_logged_sessions,
    max(logged_sessions) FILTER (is_repaired) AS repaired_logged_sessions,
    max(progressed_sessions) FILTER (NOT is_repaired) AS published_progressed_sessions,
    max(progressed_sessions) FILTER (is_repaired) AS repaired_progressed_sessions,
    max(converted_sessions) FILTER (NOT is_repaired) AS published_converted_sessions,
    max(converted_sessions) FILTER (is_repaired) AS repaired_converted_sessions,
    max(logged_converted_sessions) FILTER (NOT is_repaired) AS published_logged_converted_sessions,
    max(logged_converted_sessions) FILTER (is_repaired) AS repaired_logged_converted_sessions,
    max(average_pages_per_session) FILTER (NOT is_repaired) AS published_average_pages_per_session,
    max(average_pages_per_session) FILTER (is_repaired) AS repaired_average_pages_per_session,
    max(average_unique_pages_per_session) FILTER (NOT is_repaired) AS published_average_unique_pages_per_session,
    max(average_unique_pages_per_session) FILTER (is_repaired) AS repaired_average_unique_pages_per_session,
    max(min_pages_to_conversion) FILTER (NOT is_repaired) AS published_min_pages_to_conversion,
    max(min_pages_to_conversion) FILTER (is_repaired) AS repaired_min_pages_to_conversion,
    max(max_pages_to_conversion) FILTER (NOT is_repaired) AS published_max_pages_to_conversion,
    max(max_pages_to_conversion) FILTER (is_repaired) AS repaired_max_pages_to_conversion,
    max(avg_pages_to_conversion) FILTER (NOT is_repaired) AS published_avg_pages_to_conversion,
    max(avg_pages_to_conversion) FILTER (is_repaired) AS repaired_avg_pages_to_conversion,
    max(progression_rate) FILTER (NOT is_repaired) AS published_progression_rate,
    max(progression_rate) FILTER (is_repaired) AS repaired_progression_rate,
    max(conversion_rate) FILTER (NOT is_repaired) AS published_conversion_rate,
    max(conversion_rate) FILTER (is_repaired) AS repaired_conversion_rate
FROM sides
GROUP BY ALL
