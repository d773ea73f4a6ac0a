-- read_region_files: Rows of ``<code>.TXT`` for every listed code; unlisted files are ignored.
WITH
listed AS (
  SELECT r.file_name, r.region_code, r.gender, r.birth_year, r.first_name, r.name_count, r.received_at
  FROM region_counts r WHERE r.file_name IN (SELECT region_code || '.TXT' FROM region_codes)
)
SELECT region_code, gender, birth_year, first_name, name_count FROM listed
