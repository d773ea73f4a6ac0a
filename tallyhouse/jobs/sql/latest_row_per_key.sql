-- latest_row_per_key: Per region key, the most recently received row; keys tied at the latest time
-- yield none.
WITH
listed AS (
  SELECT r.file_name, r.region_code, r.gender, r.birth_year, r.first_name, r.name_count, r.received_at
  FROM region_counts r WHERE r.file_name IN (SELECT region_code || '.TXT' FROM region_codes)
),
d AS (SELECT DISTINCT * FROM listed WHERE region_code IS NOT NULL AND birth_year IS NOT NULL AND gender IS NOT NULL
        AND first_name IS NOT NULL AND first_name <> ''),
k AS (SELECT *, max(received_at) OVER w AS latest
      FROM d WINDOW w AS (PARTITION BY upper(region_code), birth_year, lower(rtrim(first_name)), upper(gender)))

SELECT file_name, region_code, gender, birth_year, first_name, name_count, received_at FROM (
  SELECT *, count(*) OVER (PARTITION BY upper(region_code), birth_year, lower(rtrim(first_name)), upper(gender),
                                        received_at) AS at_latest
  FROM k WHERE received_at = latest) WHERE at_latest = 1
