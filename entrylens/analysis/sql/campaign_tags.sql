-- Sessions by the campaign tags of their entry URL.
-- uses: start_sessions
WITH cut AS (
    SELECT *,
        string_split(entry_url, '#')[1] AS address,
        CASE WHEN contains(address, '?') THEN string_split(address[strpos(address, '?') + 1:], '&') END AS pieces
    FROM start_sessions
)
SELECT
    [piece[12:] FOR piece IN pieces IF starts_with(piece, 'utm_source=')][1] AS utm_source,
    [piece[12:] FOR piece IN pieces IF starts_with(piece, 'utm_medium=')][1] AS utm_medium,
    count(*) AS sessions,
    count(*) FILTER (id_tracking IS NULL) AS untracked_sessions,
    count(*) FILTER (is_converted) AS converted_sessions
FROM cut
GROUP BY utm_source, utm_medium
