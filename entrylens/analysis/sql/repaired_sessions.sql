-- Hits without a session id, with their visitor's latest session key of the last 30 minutes.
-- uses: session_hits
SELECT user_pseudo_id, event_timestamp, event_name, is_converting, (
    SELECT last(known.session_key ORDER BY known.event_timestamp, known.session_key)
    FROM session_hits known
    WHERE known.user_pseudo_id = lost.user_pseudo_id
        AND known.event_timestamp BETWEEN lost.event_timestamp - 1800000000 AND lost.event_timestamp
) AS repaired_session_key
FROM dated_hits lost
WHERE user_pseudo_id IS NOT NULL AND session_key IS NULL
