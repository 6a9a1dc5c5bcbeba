-- The flat hits that belong to a session.
-- uses: dated_hits
SELECT * FROM dated_hits WHERE session_key IS NOT NULL
