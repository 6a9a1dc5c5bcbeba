-- The state of each funnel's load on each calendar day.
-- uses: compacted_report
WITH days AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS event_date
    FROM funnel_report
), counted AS (
    SELECT variant, event_date, count(*) AS stored, count(DISTINCT r) AS different FROM marked_report r GROUP BY ALL
), kept AS (
    SELECT variant, event_date, count(*) AS kept_rows FROM compacted_report GROUP BY ALL
)
SELECT
    variant, event_date, coalesce(stored, 0) AS row_count, coalesce(kept_rows, 0) AS group_count,
    CASE
        WHEN stored IS NULL THEN 'missing'
        WHEN different > kept_rows THEN 'conflicting'
        WHEN stored > kept_rows THEN 'doubled'
        ELSE 'ok'
    END AS status
FROM (SELECT unnest(['start', 'tracked']) AS variant, event_date FROM days)
LEFT JOIN counted USING (variant, event_date)
LEFT JOIN kept USING (variant, event_date)
