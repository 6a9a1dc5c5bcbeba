-- Each day's hits, visitors and report rows after the requested visitors were erased.
-- uses: visitor_profiles
WITH requested AS (
    SELECT DISTINCT user_pseudo_id, true AS is_erased FROM erasure_requests WHERE user_pseudo_id IS NOT NULL
), remaining AS (
    SELECT * FROM web_hits ANTI JOIN requested USING (user_pseudo_id)
), report AS (
    WITH web_hits AS (SELECT * FROM remaining) SELECT * FROM (${both_funnels})
), hit_counts AS (
    SELECT date_text, event_date, count(is_erased) AS erased_hits, count(*) - count(is_erased) AS hits
    FROM flat_hits LEFT JOIN requested USING (user_pseudo_id)
    GROUP BY ALL
), profile_counts AS (
    SELECT first_date AS event_date, count(is_erased) AS erased, count(*) - count(is_erased) AS kept
    FROM visitor_profiles LEFT JOIN requested USING (user_pseudo_id)
    GROUP BY ALL
)
SELECT
    date_text AS event_date, erased_hits, hits, coalesce(erased, 0) AS erased_profiles, coalesce(kept, 0) AS profiles,
    count(*) FILTER (variant = 'start') AS start_groups,
    sum(if(variant = 'start', total_sessions, 0))::BIGINT AS start_sessions,
    sum(if(variant = 'start', converted_sessions, 0))::BIGINT AS start_converted,
    count(*) FILTER (variant = 'tracked') AS tracked_groups,
    sum(if(variant = 'tracked', total_sessions, 0))::BIGINT AS tracked_sessions,
    sum(if(variant = 'tracked', converted_sessions, 0))::BIGINT AS tracked_converted
FROM hit_counts LEFT JOIN profile_counts USING (event_date) LEFT JOIN report USING (event_date)
GROUP BY ALL
