-- check_unique_keys: Keys held by more than one distinct row in the national and region files.
WITH
yearly AS (
  SELECT DISTINCT file_name, first_name, gender, name_count, received_at,
         CAST(substr(file_name, 4, 4) AS INTEGER) AS report_year
  FROM yearly_counts
  WHERE regexp_full_match(file_name, 'yob[0-9]{4}\.txt')
    AND CAST(substr(file_name, 4, 4) AS INTEGER) BETWEEN 1880 AND 2017
),
listed AS (
  SELECT r.file_name, r.region_code, r.gender, r.birth_year, r.first_name, r.name_count, r.received_at
  FROM region_counts r WHERE r.file_name IN (SELECT region_code || '.TXT' FROM region_codes)
), rd AS (SELECT DISTINCT * FROM listed)

SELECT 'yearly' AS source, CAST(NULL AS VARCHAR) AS region_code, report_year, lower(rtrim(first_name)) AS name_key,
       upper(gender) AS gender, count(*) AS rows
FROM yearly WHERE first_name IS NOT NULL AND gender IS NOT NULL GROUP BY 3, 4, 5 HAVING count(*) > 1
UNION ALL
SELECT 'region', upper(region_code), birth_year, lower(rtrim(first_name)), upper(gender), count(*)
FROM rd WHERE region_code IS NOT NULL AND birth_year IS NOT NULL AND first_name IS NOT NULL AND gender IS NOT NULL
GROUP BY 2, 3, 4, 5 HAVING count(*) > 1
