-- Both bags as one long table.
-- uses: bag_entries
SELECT
    * EXCLUDE (hit, entry), entry.key AS param_key, entry.value.string_value, entry.value.int_value,
    coalesce(entry.value.double_value, entry.value.float_value) AS real_value
FROM bag_entries
