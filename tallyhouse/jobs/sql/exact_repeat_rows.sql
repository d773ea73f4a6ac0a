-- exact_repeat_rows: Lines delivered more than once, identical in every column, in both count tables.
SELECT source, file_name, region_code, gender, birth_year, first_name, name_count, received_at, count(*) AS copies
FROM (
  SELECT 'yearly_counts' AS source, file_name, CAST(NULL AS VARCHAR) AS region_code, gender,
         CAST(NULL AS INTEGER) AS birth_year, first_name, name_count, received_at FROM yearly_counts
  UNION ALL
  SELECT 'region_counts', file_name, region_code, gender, birth_year, first_name, name_count, received_at
  FROM region_counts)
GROUP BY ALL HAVING count(*) > 1
