-- file_arrival_summary: Rows, distinct rows and first and last arrival time of every delivered file.
SELECT source, file_name, count(*) AS rows, count(DISTINCT row_text) AS distinct_rows,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM (
  SELECT 'yearly_counts' AS source, file_name, received_at,
         concat_ws('|', coalesce(first_name, '<null>'), coalesce(gender, '<null>'),
                   coalesce(CAST(name_count AS VARCHAR), '<null>'), CAST(received_at AS VARCHAR)) AS row_text
  FROM yearly_counts
  UNION ALL
  SELECT 'region_counts', file_name, received_at,
         concat_ws('|', coalesce(region_code, '<null>'), coalesce(gender, '<null>'),
                   coalesce(CAST(birth_year AS VARCHAR), '<null>'), coalesce(first_name, '<null>'),
                   coalesce(CAST(name_count AS VARCHAR), '<null>'), CAST(received_at AS VARCHAR))
  FROM region_counts)
GROUP BY 1, 2
