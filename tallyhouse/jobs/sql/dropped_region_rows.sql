-- dropped_region_rows: Region rows the region fact loses because their name never occurs nationally.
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
),
keys AS (SELECT DISTINCT lower(rtrim(first_name)) AS name_key FROM yearly WHERE first_name IS NOT NULL AND first_name <> ''),
rnamed AS (SELECT DISTINCT * FROM listed WHERE first_name IS NOT NULL AND first_name <> '')

SELECT * FROM rnamed WHERE lower(rtrim(first_name)) NOT IN (SELECT name_key FROM keys)
