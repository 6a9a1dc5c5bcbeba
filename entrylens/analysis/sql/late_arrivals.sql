-- What arrives at or after 04:00 UTC on the next day.
-- uses: dated_hits
WITH judged AS (
    SELECT *, bool_and(late) FILTER (is_converting) OVER (PARTITION BY session_key, event_date) AS missed
    FROM (SELECT *, received_at >= event_date + INTERVAL 28 HOUR AS late FROM dated_hits)
)
SELECT
    event_date, count(*) AS hits, count(*) FILTER (late) AS late_hits,
    count(DISTINCT session_key) FILTER (late) AS late_sessions,
    count(DISTINCT session_key) FILTER (missed) AS missed_conversions,
    max(epoch_us(received_at) - event_timestamp) AS max_delay_micros
FROM judged
GROUP BY ALL
