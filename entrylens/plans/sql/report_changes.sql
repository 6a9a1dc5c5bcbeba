-- How the tracked funnel changes when the feed's hits are merged in.
-- uses: offered_hits, tracked_funnel
WITH restated AS (
    WITH web_hits AS (SELECT * FROM offered_hits WHERE fate <> 'skipped')
    SELECT * FROM (${tracked_funnel})
), differing AS (
    SELECT *, false AS is_new FROM (SELECT * FROM tracked_funnel EXCEPT SELECT * FROM restated)
    UNION ALL
    SELECT *, true FROM (SELECT * FROM restated EXCEPT SELECT * FROM tracked_funnel)
)
SELECT
    entry_page, event_date, univers_affichage, sous_univers, type_page, id_tracking, id_tracking_page,
    demande_intention,
    CASE WHEN count(*) = 2 THEN 'update' WHEN bool_or(is_new) THEN 'insert' ELSE 'delete' END AS change_type,
    max(total_sessions) FILTER (NOT is_new) AS old_total_sessions,
    max(total_sessions) FILTER (is_new) AS new_total_sessions,
    max(converted_sessions) FILTER (NOT is_new) AS old_converted_sessions,
    max(converted_sessions) FILTER (is_new) AS new_converted_sessions,
    max(conversion_rate) FILTER (NOT is_new) AS old_conversion_rate,
    max(conversion_rate) FILTER (is_new) AS new_conversion_rate
FROM differing
GROUP BY ALL
