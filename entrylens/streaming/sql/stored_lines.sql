-- The lines of the feed per file and verdict.
-- uses: judged_lines
SELECT file_name, verdict, count(*) AS line_count, min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM judged_lines
GROUP BY ALL
