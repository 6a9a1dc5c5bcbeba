-- The funnel per day and channel.
-- uses: session_channels
SELECT
    event_date, channel,
    count(*) AS sessions,
    count(*) FILTER (is_progressed) AS progressed_sessions,
    count(*) FILTER (is_converted) AS converted_sessions,
    (20000 * converted_sessions + sessions) // (2 * sessions) / 100 AS conversion_rate
FROM session_channels
GROUP BY event_date, channel
