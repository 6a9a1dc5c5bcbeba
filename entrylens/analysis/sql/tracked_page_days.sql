-- The compacted tracked funnel per entry page and day.
-- uses: compacted_report
SELECT
    entry_page, event_date, sum(total_sessions)::BIGINT AS total_sessions,
    sum(converted_sessions)::BIGINT AS converted_sessions
FROM compacted_report
WHERE variant = 'tracked'
GROUP BY ALL
