-- The tracked funnel's rows for the day before the run date.
-- uses: tracked_funnel
SELECT * FROM tracked_funnel WHERE event_date = DATE '2024-04-07'
