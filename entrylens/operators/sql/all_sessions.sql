-- One row per session key and day.
-- uses: session_hits
SELECT
    session_key, event_date,
    min(user_pseudo_id) AS user_pseudo_id,
    min(event_timestamp) AS start_time,
    max(event_timestamp) AS end_time,
    count(*) AS hits,
    count(*) FILTER (is_view) AS page_views,
    first(page ORDER BY event_timestamp, page) FILTER (is_view AND page IS NOT NULL) AS entry_page,
    first(id_tracking ORDER BY event_timestamp, id_tracking) FILTER (is_tracking) AS id_tracking,
    first(univers_affichage ORDER BY event_timestamp, univers_affichage) FILTER (in_scope) AS univers_affichage,
    first(sous_univers ORDER BY event_timestamp, univers_affichage, sous_univers) FILTER (in_scope) AS sous_univers,
    first(device ORDER BY event_timestamp, device) FILTER (device IS NOT NULL) AS device,
    bool_or(is_logged) AS is_user_logged,
    bool_or(is_progress) AS is_progressed,
    bool_or(is_converting) AS is_converted,
    min(event_timestamp) FILTER (is_converting) AS purchase_time
FROM session_hits
GROUP BY session_key, event_date
