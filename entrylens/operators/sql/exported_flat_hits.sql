-- The flat hits as they are exported.
-- uses: flat_hits
SELECT
    user_pseudo_id, session_key, event_timestamp, event_date, event_name, page_location, type_page, demande_intention,
    is_id_tracking, id_tracking, univers_affichage, sous_univers, user_logged, transaction_id, page,
    in_scope, is_tracking, is_logged, is_progress, is_converting
FROM flat_hits
