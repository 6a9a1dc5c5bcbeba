-- Each purchase with its session key's latest tracking hit of the 30 minutes up to it.
-- uses: session_hits
SELECT DISTINCT ON (p.session_key, p.event_timestamp, p.transaction_id)
    p.session_key, p.event_timestamp AS purchase_time, p.transaction_id, t.id_tracking,
    t.event_timestamp AS tracking_time
FROM (SELECT * FROM session_hits WHERE is_converting) p
LEFT JOIN (SELECT * FROM session_hits WHERE is_tracking) t
    ON t.session_key = p.session_key AND t.event_timestamp BETWEEN p.event_timestamp - 1800000000 AND p.event_timestamp
ORDER BY t.event_timestamp DESC, t.id_tracking DESC
