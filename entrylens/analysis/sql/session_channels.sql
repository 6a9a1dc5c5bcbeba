-- All sessions with the channel that the register gave their code on their day.
-- uses: all_sessions
SELECT *,
    CASE WHEN id_tracking IS NULL THEN 'untracked' ELSE coalesce((
        SELECT channel FROM tracking_codes c
        WHERE c.id_tracking = s.id_tracking AND c.valid_from <= s.event_date
        ORDER BY valid_from DESC, channel NULLS LAST
        LIMIT 1
    ), 'unknown') END AS channel
FROM all_sessions s
