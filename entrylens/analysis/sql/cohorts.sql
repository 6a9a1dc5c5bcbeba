-- Visitors by the day of their first session, followed over the days after it.
-- uses: all_sessions
WITH visitors AS (
    SELECT min(event_date) AS cohort_date, list(event_date) AS days, min(event_date) FILTER (is_converted) AS bought
    FROM all_sessions
    GROUP BY user_pseudo_id
), followed AS (
    SELECT *, unnest(generate_series(0, (SELECT max(event_date) FROM all_sessions) - cohort_date))::INT AS days_since
    FROM visitors
)
SELECT
    cohort_date, days_since, count(*) AS cohort_size,
    count(*) FILTER (list_contains(days, cohort_date + days_since)) AS active_visitors,
    count(*) FILTER (bought <= cohort_date + days_since) AS converted_so_far
FROM followed
GROUP BY ALL
