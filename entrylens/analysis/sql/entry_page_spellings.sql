-- Entry pages that differ only in case, fragment, padding or trailing slashes.
-- uses: all_sessions
WITH spelt AS (
    SELECT *, count(*) OVER (PARTITION BY entry_page) AS uses FROM all_sessions WHERE entry_page IS NOT NULL
)
SELECT
    rtrim(lower(trim(string_split(entry_page, '#')[1], ' ')), '/') AS canonical_page,
    count(DISTINCT entry_page) AS spellings,
    first(entry_page ORDER BY uses DESC, entry_page) AS commonest_spelling,
    count(*) AS sessions,
    count(*) FILTER (is_converted) AS converted_sessions,
    sessions - max(uses) AS stray_sessions
FROM spelt
GROUP BY canonical_page
HAVING spellings > 1
