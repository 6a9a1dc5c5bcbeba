-- Orders and revenue per entry page, each order at its first hit.
-- uses: all_sessions
WITH first_hits AS (
    SELECT DISTINCT ON (transaction_id)
        session_key, event_date, purchase_revenue, count(*) OVER (PARTITION BY transaction_id) AS sent
    FROM session_hits
    WHERE is_converting AND transaction_id NOT IN ('', '(not set)')
    ORDER BY event_timestamp, session_key, event_date, purchase_revenue DESC NULLS LAST
)
SELECT
    entry_page, count(*) AS transactions, sum(sent - 1)::BIGINT AS resent_hits,
    sum(coalesce(purchase_revenue, 0)) AS revenue
FROM first_hits
JOIN all_sessions USING (session_key, event_date)
GROUP BY ALL
