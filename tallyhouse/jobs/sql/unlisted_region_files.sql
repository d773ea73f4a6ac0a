-- unlisted_region_files: Region files in the delivery that the lookup does not name, with their line
-- counts.
SELECT file_name, count(*) AS rows, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at FROM region_counts
WHERE file_name NOT IN (SELECT region_code || '.TXT' FROM region_codes) GROUP BY file_name
