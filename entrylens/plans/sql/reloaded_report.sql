-- The report after replacing the tracked rows of every day with hits.
-- uses: tracked_funnel
SELECT * FROM funnel_report
WHERE average_unique_pages_per_session IS NULL OR event_date NOT IN (SELECT event_date FROM dated_hits)
UNION ALL
SELECT * FROM tracked_funnel
