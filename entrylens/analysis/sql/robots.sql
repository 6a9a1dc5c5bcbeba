-- Visitors and days with at least 20 page views in less than a minute.
-- uses: dated_hits
WITH viewed AS (
    SELECT DISTINCT user_pseudo_id, event_date, event_timestamp, page_location, page
    FROM dated_hits
    WHERE is_view AND user_pseudo_id IS NOT NULL
), bursts AS (
    SELECT *,
        count(*) OVER (PARTITION BY user_pseudo_id, event_date ORDER BY event_timestamp RANGE 59999999 PRECEDING)
            AS burst
    FROM viewed
)
SELECT
    user_pseudo_id, event_date,
    max(burst) AS peak_views, count(*) AS page_views, count(DISTINCT page) AS distinct_pages
FROM bursts
GROUP BY ALL
HAVING peak_views >= 20
