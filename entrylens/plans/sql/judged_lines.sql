-- Each line of the feed with its verdict.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM hit_feed
)
SELECT *,
    CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
        WHEN (json_type(doc, '$.event_date') = 'VARCHAR'
              AND regexp_full_match(doc ->> 'event_date', '[0-9]{8}') AND (doc ->> 'event_date') >= '0001'
              AND try_strptime(doc ->> 'event_date', '%Y%m%d') IS NOT NULL) IS NOT TRUE THEN 'bad_date'
        WHEN regexp_full_match(doc ->> 'event_timestamp', '[0-9]{1,18}') IS NOT TRUE THEN 'bad_timestamp'
        WHEN (json_type(doc, '$.event_name') = 'VARCHAR' AND (doc ->> 'event_name') <> '') IS NOT TRUE THEN 'no_name'
        WHEN json_type(doc, '$.event_params') NOT IN ('NULL', 'ARRAY')
            OR json_type(doc, '$.user_properties') NOT IN ('NULL', 'ARRAY') THEN 'bad_bag'
        ELSE 'ok'
    END AS verdict
FROM parsed
