-- Conversions per tracking code by first touch, last touch and equal shares, over the 168 hours before each.
-- uses: all_sessions
WITH touches AS (
    SELECT DISTINCT user_pseudo_id, event_timestamp, id_tracking FROM dated_hits WHERE is_tracking
), paired AS (
    SELECT
        t.id_tracking,
        row_number() OVER (purchase ORDER BY t.event_timestamp, t.id_tracking) AS number,
        count(*) OVER purchase AS total
    FROM all_sessions s
    LEFT JOIN touches t ON t.user_pseudo_id = s.user_pseudo_id
        AND t.event_timestamp BETWEEN purchase_time - 168 * 3600000000 AND purchase_time
    WHERE is_converted
    WINDOW purchase AS (PARTITION BY session_key, event_date)
)
SELECT
    id_tracking, count(*) FILTER (number = 1) AS first_touch, count(*) FILTER (number = total) AS last_touch,
    sum(1 / total) AS linear_credit
FROM paired
GROUP BY ALL
