-- The stored report with the funnel that wrote each row.
SELECT CASE WHEN average_unique_pages_per_session IS NULL THEN 'start' ELSE 'tracked' END AS variant, *
FROM funnel_report
