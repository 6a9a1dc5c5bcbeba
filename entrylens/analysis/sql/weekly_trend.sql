-- The compacted report per week, next to the week before.
-- uses: compacted_report
WITH weeks AS (
    SELECT
        variant, entry_page, date_trunc('week', event_date)::DATE AS week_start,
        count(DISTINCT event_date) AS reported_days,
        sum(total_sessions)::BIGINT AS total_sessions,
        sum(converted_sessions)::BIGINT AS converted_sessions,
        sum(average_pages_per_session * total_sessions)
            / nullif(sum(total_sessions) FILTER (average_pages_per_session IS NOT NULL), 0)
            AS average_pages_per_session,
        100 * sum(converted_sessions) / nullif(sum(total_sessions), 0) AS conversion_rate
    FROM compacted_report
    GROUP BY ALL
)
SELECT this.*, previous.conversion_rate AS previous_conversion_rate
FROM weeks this
LEFT JOIN weeks previous
    ON previous.variant = this.variant AND previous.entry_page = this.entry_page
    AND previous.week_start = this.week_start - 7
