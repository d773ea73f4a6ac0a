-- national_fact_lookup: Every national row with its name replaced by the id of its name key
-- (lossless).
WITH
yearly AS (
  SELECT DISTINCT file_name, first_name, gender, name_count, received_at,
         CAST(substr(file_name, 4, 4) AS INTEGER) AS report_year
  FROM yearly_counts
  WHERE regexp_full_match(file_name, 'yob[0-9]{4}\.txt')
    AND CAST(substr(file_name, 4, 4) AS INTEGER) BETWEEN 1880 AND 2017
),
named AS (SELECT *, lower(rtrim(first_name)) AS name_key FROM yearly WHERE first_name IS NOT NULL AND first_name <> ''),
ids AS (SELECT name_key, CAST(row_number() OVER (ORDER BY name_key) AS INTEGER) AS first_name_id
        FROM (SELECT DISTINCT name_key FROM named))

SELECT report_year, first_name_id, name_key, gender, name_count FROM named JOIN ids USING (name_key)
