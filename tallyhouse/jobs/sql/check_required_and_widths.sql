-- check_required_and_widths: Rows breaking each required-field and width rule, per file kind
-- (identical rows once).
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

SELECT 'yearly' AS source, rule, violations FROM (
  SELECT count(*) FILTER (WHERE first_name IS NULL OR first_name = '') AS "first_name:required",
         count(*) FILTER (WHERE gender IS NULL OR gender = '') AS "gender:required",
         count(*) FILTER (WHERE name_count IS NULL) AS "name_count:required",
         count(*) FILTER (WHERE length(first_name) > 255) AS "first_name:width",
         count(*) FILTER (WHERE length(gender) > 1) AS "gender:width"
  FROM yearly) UNPIVOT (violations FOR rule IN (COLUMNS(*)))
UNION ALL
SELECT 'region' AS source, rule, violations FROM (
  SELECT count(*) FILTER (WHERE region_code IS NULL OR region_code = '') AS "region_code:required",
         count(*) FILTER (WHERE gender IS NULL OR gender = '') AS "gender:required",
         count(*) FILTER (WHERE birth_year IS NULL) AS "birth_year:required",
         count(*) FILTER (WHERE first_name IS NULL OR first_name = '') AS "first_name:required",
         count(*) FILTER (WHERE name_count IS NULL) AS "name_count:required",
         count(*) FILTER (WHERE length(region_code) > 2) AS "region_code:width",
         count(*) FILTER (WHERE length(gender) > 1) AS "gender:width",
         count(*) FILTER (WHERE length(first_name) > 15) AS "first_name:width"
  FROM rd) UNPIVOT (violations FOR rule IN (COLUMNS(*)))
