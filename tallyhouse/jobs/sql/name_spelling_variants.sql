-- name_spelling_variants: Name keys written in more than one exact way across both file kinds.
WITH
listed AS (
  SELECT r.file_name, r.region_code, r.gender, r.birth_year, r.first_name, r.name_count, r.received_at
  FROM region_counts r WHERE r.file_name IN (SELECT region_code || '.TXT' FROM region_codes)
)

SELECT lower(rtrim(first_name)) AS name_key, count(DISTINCT first_name) AS spellings, count(*) AS rows
FROM (
  SELECT first_name FROM yearly_counts WHERE regexp_full_match(file_name, 'yob[0-9]{4}\.txt')
    AND CAST(substr(file_name, 4, 4) AS INTEGER) BETWEEN 1880 AND 2017
  UNION ALL SELECT first_name FROM listed)
WHERE first_name IS NOT NULL AND first_name <> ''
GROUP BY 1 HAVING count(DISTINCT first_name) > 1
