-- Tracking codes whose sessions get no channel, with the likely fault of the register.
-- uses: session_channels
WITH gaps AS (
    SELECT
        id_tracking, min(event_date) AS first_date, count(*) AS sessions,
        count(*) FILTER (is_converted) AS converted_sessions
    FROM session_channels
    WHERE channel = 'unknown'
    GROUP BY ALL
), compared AS (
    SELECT gaps.*,
        min(valid_from) FILTER (c.id_tracking = gaps.id_tracking) AS entered,
        bool_or(c.id_tracking = gaps.id_tracking) AS is_listed,
        min(c.id_tracking) AS alike
    FROM gaps
    LEFT JOIN tracking_codes c ON lower(trim(c.id_tracking, ' ')) = lower(trim(gaps.id_tracking, ' '))
    GROUP BY ALL
)
SELECT * EXCLUDE (entered, is_listed, alike),
    CASE
        WHEN first_date < entered THEN 'entered_late'
        WHEN is_listed THEN 'incomplete'
        WHEN alike IS NOT NULL THEN 'misspelt'
        ELSE 'missing'
    END AS fault,
    CASE WHEN fault = 'misspelt' THEN alike END AS registered_as
FROM compared
