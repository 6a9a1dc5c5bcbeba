-- The main fields of each hit that comes from the feed.
-- uses: feed_hits
SELECT
    line_id, strptime(event_date, '%Y%m%d')::DATE AS event_date, event_timestamp, event_name,
    user_pseudo_id || '-' || [e.value.int_value FOR e IN event_params IF e.key = 'ga_session_id'][1] AS session_key,
    list_max([e.value.string_value FOR e IN event_params IF e.key = 'page_location']) AS page_location,
    [e.value.string_value FOR e IN user_properties IF e.key = 'user_logged'][1] AS user_logged,
    ecommerce.transaction_id, ecommerce.purchase_revenue,
    coalesce(len(event_params), 0) AS param_entries
FROM feed_hits
