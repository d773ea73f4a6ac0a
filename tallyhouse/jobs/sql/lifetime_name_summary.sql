-- lifetime_name_summary: First and last report year and total births of every name, genders pooled.
WITH
yearly AS (
  SELECT DISTINCT file_name, first_name, gender, name_count, received_at,
         CAST(substr(file_name, 4, 4) AS INTEGER) AS report_year
  FROM yearly_counts
  WHERE regexp_full_match(file_name, 'yob[0-9]{4}\.txt')
    AND CAST(substr(file_name, 4, 4) AS INTEGER) BETWEEN 1880 AND 2017
)

SELECT lower(rtrim(first_name)) AS name_key, min(report_year) AS first_report_year, max(report_year) AS last_report_year,
       CAST(sum(name_count) AS BIGINT) AS total_name_count, CAST(length(lower(rtrim(first_name))) AS INTEGER) AS name_length
FROM yearly WHERE first_name IS NOT NULL AND first_name <> '' AND name_count IS NOT NULL GROUP BY 1, 5
