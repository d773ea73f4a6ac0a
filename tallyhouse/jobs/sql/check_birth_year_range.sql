-- check_birth_year_range: Listed region rows whose birth year lies outside ``[lo, hi]`` (null passes).
WITH
listed AS (
  SELECT r.file_name, r.region_code, r.gender, r.birth_year, r.first_name, r.name_count, r.received_at
  FROM region_counts r WHERE r.file_name IN (SELECT region_code || '.TXT' FROM region_codes)
)
SELECT * FROM listed WHERE birth_year < 1880 OR birth_year > 2018
