-- Timely in-scope hits in windows of 30 minutes that start every 10.
-- uses: dated_hits
WITH timely AS (
    SELECT *, event_timestamp - (event_timestamp % 600000000 + 600000000) % 600000000 AS slot
    FROM dated_hits
    WHERE in_scope AND epoch_us(received_at) - event_timestamp <= 3600000000
)
SELECT
    window_start, univers_affichage, count(*) AS hits, count(*) FILTER (is_view) AS page_views,
    count(*) FILTER (is_converting) AS converting_hits, count(DISTINCT user_pseudo_id) AS visitors
FROM (SELECT *, unnest([slot, slot - 600000000, slot - 1200000000]) AS window_start FROM timely)
GROUP BY ALL
