-- The flat hits with a valid date.
-- uses: flat_hits
SELECT * EXCLUDE (event_params) FROM flat_hits WHERE event_date IS NOT NULL
