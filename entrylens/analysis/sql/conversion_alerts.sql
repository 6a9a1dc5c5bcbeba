-- Days on which a page's conversions break away from its previous two weeks.
-- uses: tracked_page_days
WITH judged AS (
    SELECT today.*, sum(past.converted_sessions) / nullif(sum(past.total_sessions), 0) AS p
    FROM tracked_page_days today
    JOIN tracked_page_days past
        ON past.entry_page = today.entry_page AND today.event_date - past.event_date BETWEEN 1 AND 14
    GROUP BY ALL
    HAVING count(*) >= 7
)
SELECT
    * EXCLUDE (p), p AS baseline_share,
    (converted_sessions - total_sessions * p) / sqrt(abs(total_sessions * p * (1 - p))) AS z_score
FROM judged
WHERE total_sessions > 0 AND p > 0 AND p < 1 AND abs(z_score) > 3.29
