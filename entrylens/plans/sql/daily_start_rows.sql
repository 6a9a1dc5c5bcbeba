-- The start funnel's rows for the day before the run date.
-- uses: start_funnel
SELECT * FROM start_funnel WHERE event_date = DATE '2024-04-07'
