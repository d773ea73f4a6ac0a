-- conform_region_rows: Listed region rows reshaped to the region fact's names, order and types.
WITH
listed AS (
  SELECT r.file_name, r.region_code, r.gender, r.birth_year, r.first_name, r.name_count, r.received_at
  FROM region_counts r WHERE r.file_name IN (SELECT region_code || '.TXT' FROM region_codes)
)
SELECT birth_year AS report_year, region_code, first_name, gender, name_count FROM listed
