-- The faults and losses of each daily shard.
WITH listed AS (
    SELECT *,
        [e.value.int_value FOR e IN event_params IF e.key = 'ga_session_id'] AS session_ids,
        [e FOR e IN user_properties IF e.key = 'user_logged'] AS logins
    FROM web_hits
)
SELECT
    event_date,
    regexp_full_match(event_date, '[0-9]{8}') AND event_date >= '0001'
        AND try_strptime(event_date, '%Y%m%d') IS NOT NULL AS valid_date,
    count(*) AS hits,
    count(*) FILTER (user_pseudo_id IS NULL) AS no_visitor,
    count(*) FILTER (starts_with(user_pseudo_id, '00000')) AS test_hits,
    count(*) FILTER (session_ids[1] IS NULL) AS no_session_id,
    count(*) FILTER (len(session_ids) > 1) AS repeated_session_id,
    count(*) FILTER (len(logins) > 1) AS repeated_login,
    count(*) FILTER (event_name = 'purchase' AND ecommerce.transaction_id IS NULL) AS purchases_without_id,
    hits - count(DISTINCT (
        user_pseudo_id, event_timestamp, event_name, event_params, user_properties, ecommerce, user_id, device
    )) AS repeated_rows,
    valid_date AND repeated_session_id = 0 AND repeated_login = 0 AS passes
FROM listed
GROUP BY event_date
