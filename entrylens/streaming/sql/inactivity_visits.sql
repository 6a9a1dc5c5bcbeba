-- Each visitor's runs of hits without a pause of more than 30 minutes.
-- uses: dated_hits
WITH paused AS (
    SELECT *,
        event_timestamp - lag(event_timestamp) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS pause
    FROM dated_hits
    WHERE user_pseudo_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS visit
    FROM paused
)
SELECT
    user_pseudo_id, min(event_timestamp) AS start_time, max(event_timestamp) AS end_time, count(*) AS hits,
    count(DISTINCT session_key) AS session_keys, bool_or(is_converting) AS is_converted
FROM numbered
GROUP BY user_pseudo_id, visit
