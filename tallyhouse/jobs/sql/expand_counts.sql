-- expand_counts: Every listed region row of 1966-2015, repeats included, repeated once per counted
-- birth.
WITH
listed AS (
  SELECT r.file_name, r.region_code, r.gender, r.birth_year, r.first_name, r.name_count, r.received_at
  FROM region_counts r WHERE r.file_name IN (SELECT region_code || '.TXT' FROM region_codes)
)

SELECT region_code, birth_year, first_name, gender, unnest(range(1, least(name_count, 10000000) + 1)) AS n
FROM listed WHERE birth_year BETWEEN 1966 AND 2015 AND name_count >= 1
