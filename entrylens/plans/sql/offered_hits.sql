-- The stored hits and those of the feed, each with what a merge does to it.
-- uses: feed_hits
SELECT *,
    CASE
        WHEN line_id IS NULL THEN 'stored'
        WHEN row_number() OVER (
            PARTITION BY event_date, user_pseudo_id, event_timestamp, event_name, event_params
            ORDER BY line_id NULLS FIRST
        ) = 1 THEN 'inserted'
        ELSE 'skipped'
    END AS fate
FROM (SELECT * FROM web_hits UNION ALL BY NAME SELECT * FROM feed_hits)
