-- Every nested hit as a flat row, with the extra fields that analyses need.
WITH unpacked AS (
    SELECT
        user_pseudo_id, event_timestamp, event_name, received_at, event_params,
        event_date AS date_text,
        user_pseudo_id || '-' || [e.value.int_value FOR e IN event_params IF e.key = 'ga_session_id'][1] AS session_key,
        CASE WHEN regexp_full_match(event_date, '[0-9]{8}') AND event_date >= '0001'
             THEN try_strptime(event_date, '%Y%m%d')::DATE END AS event_date,
        list_max([e.value.string_value FOR e IN event_params IF e.key = 'page_location']) AS page_location,
        list_max([e.value.string_value FOR e IN event_params IF e.key = 'type_page']) AS type_page,
        list_max([e.value.string_value FOR e IN event_params IF e.key = 'demande_intention']) AS demande_intention,
        list_max([e.value.string_value FOR e IN event_params IF e.key = 'is_id_tracking']) AS is_id_tracking,
        list_max([e.value.string_value FOR e IN event_params IF e.key = 'id_tracking']) AS id_tracking,
        list_max([e.value.string_value FOR e IN event_params IF e.key = 'univers_affichage']) AS univers_affichage,
        list_max([e.value.string_value FOR e IN event_params IF e.key = 'sous_univers']) AS sous_univers,
        [e.value.string_value FOR e IN user_properties IF e.key = 'user_logged'][1] AS user_logged,
        ecommerce.transaction_id, ecommerce.purchase_revenue, device.category AS device
    FROM web_hits
)
SELECT *,
    string_split(page_location, '?')[1] AS page,
    (univers_affichage IN ('internet', 'mobile') AND sous_univers IN ('fibre', 'terminal')) IS TRUE AS in_scope,
    (event_name = 'debug' AND is_id_tracking = 'true' AND id_tracking IS NOT NULL) IS TRUE AS is_tracking,
    (user_logged = 'oui') IS TRUE AS is_logged,
    (contains(type_page, 'configurateur') OR contains(type_page, 'tunnel')) IS TRUE AS is_progress,
    in_scope AND event_name = 'purchase' AND transaction_id IS NOT NULL AS is_converting,
    event_name = 'page_view' AS is_view
FROM unpacked
