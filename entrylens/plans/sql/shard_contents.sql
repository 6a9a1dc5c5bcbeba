-- What the shards of a range of days hold.
-- uses: flat_hits
SELECT
    date_text AS shard_suffix, event_name,
    count(*) AS hits,
    count(DISTINCT user_pseudo_id) AS visitors,
    coalesce(sum(len(event_params)), 0)::BIGINT AS param_entries,
    min(event_timestamp) AS first_time,
    max(event_timestamp) AS last_time
FROM flat_hits
WHERE event_date BETWEEN DATE '2024-03-29' AND DATE '2024-04-02'
GROUP BY ALL
