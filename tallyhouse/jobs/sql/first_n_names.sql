-- first_n_names: The ``n`` all-time most frequent names with their rank.
WITH
yearly AS (
  SELECT DISTINCT file_name, first_name, gender, name_count, received_at,
         CAST(substr(file_name, 4, 4) AS INTEGER) AS report_year
  FROM yearly_counts
  WHERE regexp_full_match(file_name, 'yob[0-9]{4}\.txt')
    AND CAST(substr(file_name, 4, 4) AS INTEGER) BETWEEN 1880 AND 2017
)

SELECT * FROM (
  SELECT name_key, total_name_count,
         CAST(row_number() OVER (ORDER BY total_name_count DESC, name_key) AS INTEGER) AS rank
  FROM (SELECT lower(rtrim(first_name)) AS name_key, CAST(sum(name_count) AS BIGINT) AS total_name_count
        FROM yearly WHERE first_name IS NOT NULL AND first_name <> '' AND name_count IS NOT NULL GROUP BY 1))
WHERE rank <= 100
