-- Converted persons by their first device and that of their first purchase.
-- uses: all_sessions, persons
WITH lives AS (
    SELECT
        list(device ORDER BY start_time, session_key, event_date) AS devices,
        list(user_pseudo_id ORDER BY start_time, session_key, event_date) AS browsers,
        list_position(list(is_converted ORDER BY start_time, session_key, event_date), true) AS place
    FROM all_sessions
    JOIN persons USING (user_pseudo_id)
    GROUP BY person_id
    HAVING bool_or(is_converted)
)
SELECT
    devices[1] AS first_device, devices[place] AS purchase_device, count(*) AS persons,
    count(*) FILTER (browsers[1] <> browsers[place]) AS switched_browser, avg(place) AS avg_sessions_to_conversion
FROM lives
GROUP BY ALL
