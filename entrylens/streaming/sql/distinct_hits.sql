-- Each hit once, however often it was delivered.
-- uses: flat_hits
SELECT date_text AS event_date, user_pseudo_id, event_timestamp, event_name, session_key, page_location
FROM flat_hits
QUALIFY row_number() OVER (PARTITION BY date_text, user_pseudo_id, event_timestamp, event_name, event_params) = 1
