-- The tracked funnel of the hits that are not a robot's.
-- uses: robots
WITH human_hits AS (
    SELECT * FROM web_hits
    ANTI JOIN (SELECT user_pseudo_id, strftime(event_date, '%Y%m%d') AS event_date FROM robots)
        USING (user_pseudo_id, event_date)
)
SELECT * FROM (WITH web_hits AS (SELECT * FROM human_hits) SELECT * FROM (${tracked_funnel}))
