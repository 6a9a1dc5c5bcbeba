-- Each day's hits before and after the feed is merged in.
-- uses: offered_hits
SELECT
    event_date,
    count(*) FILTER (fate = 'stored') AS stored_hits,
    count(*) FILTER (fate = 'inserted') AS inserted_hits,
    count(*) FILTER (fate = 'skipped') AS skipped_lines,
    stored_hits + inserted_hits AS hits,
    count(DISTINCT user_pseudo_id || '-' || [e.value.int_value FOR e IN event_params IF e.key = 'ga_session_id'][1])
        AS sessions
FROM offered_hits
GROUP BY event_date
