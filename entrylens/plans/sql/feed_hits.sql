-- The accepted lines of the feed as nested hits.
-- uses: judged_lines
SELECT
    unnest(json_transform(doc, '{
        "user_pseudo_id": "VARCHAR", "event_timestamp": "BIGINT", "event_date": "VARCHAR", "event_name": "VARCHAR",
        "event_params": [{"key": "VARCHAR", "value": {
            "string_value": "VARCHAR", "int_value": "BIGINT", "float_value": "DOUBLE", "double_value": "DOUBLE"}}],
        "user_properties": [{"key": "VARCHAR", "value": {
            "string_value": "VARCHAR", "int_value": "BIGINT", "float_value": "DOUBLE", "double_value": "DOUBLE"}}],
        "ecommerce": {"transaction_id": "VARCHAR", "purchase_revenue": "DOUBLE"},
        "user_id": "VARCHAR", "device": {"category": "VARCHAR"}
    }')),
    received_at, line_id
FROM judged_lines
WHERE verdict = 'ok'
