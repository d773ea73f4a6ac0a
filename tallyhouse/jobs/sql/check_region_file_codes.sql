-- check_region_file_codes: Listed region rows whose region code differs (exactly) from their file's
-- code.
WITH
listed AS (
  SELECT r.file_name, r.region_code, r.gender, r.birth_year, r.first_name, r.name_count, r.received_at
  FROM region_counts r WHERE r.file_name IN (SELECT region_code || '.TXT' FROM region_codes)
)

SELECT * FROM listed WHERE region_code IS NULL OR region_code <> substr(file_name, 1, length(file_name) - 4)
