-- Both funnels of every day, with the columns of the shared report.
-- uses: start_funnel, tracked_funnel
SELECT 'tracked' AS variant, * FROM tracked_funnel
UNION ALL BY NAME
SELECT 'start' AS variant, * FROM start_funnel
