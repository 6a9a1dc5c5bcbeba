-- What one night appends to the shared report.
-- uses: daily_start_rows, daily_tracked_rows
SELECT 'tracked' AS variant, * FROM daily_tracked_rows
UNION ALL BY NAME
SELECT 'start' AS variant, * FROM daily_start_rows
