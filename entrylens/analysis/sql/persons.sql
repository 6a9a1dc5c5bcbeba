-- Visitors joined into persons by shared accounts.
WITH RECURSIVE logins AS (
    SELECT DISTINCT user_pseudo_id, nullif(user_id, '') AS account FROM web_hits WHERE user_pseudo_id IS NOT NULL
), labelled(user_pseudo_id, person_id) USING KEY (user_pseudo_id) AS (
    SELECT DISTINCT user_pseudo_id, user_pseudo_id FROM logins
    UNION ALL
    SELECT user_pseudo_id, min(offer)
    FROM (SELECT account, min(person_id) AS offer FROM labelled JOIN logins USING (user_pseudo_id) GROUP BY ALL)
    JOIN logins USING (account)
    JOIN recurring.labelled known USING (user_pseudo_id)
    WHERE offer < known.person_id
    GROUP BY ALL
)
SELECT user_pseudo_id, person_id, visitors, accounts
FROM labelled
JOIN (
    SELECT person_id, count(DISTINCT user_pseudo_id) AS visitors, count(DISTINCT account) AS accounts
    FROM labelled
    JOIN logins USING (user_pseudo_id)
    GROUP BY ALL
) USING (person_id)
