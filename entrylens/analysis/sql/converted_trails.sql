-- The numbered hits of every converted session.
-- uses: all_sessions
SELECT
    session_key, event_date,
    row_number() OVER (PARTITION BY session_key, event_date ORDER BY event_timestamp, event_name, page NULLS FIRST)
        AS hit_number,
    event_timestamp, event_name, page, entry_page, event_timestamp <= purchase_time AS up_to_purchase
FROM session_hits
JOIN all_sessions USING (session_key, event_date)
WHERE is_converted
