-- The verdict on each line of the feed.
-- uses: judged_lines
SELECT line_id, file_name, verdict FROM judged_lines
