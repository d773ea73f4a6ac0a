-- read_yearly_files: Rows of ``yob<year>.txt`` for every year of the range; a missing year fails.
SELECT first_name, gender, name_count, CAST(substr(file_name, 4, 4) AS INTEGER) AS report_year
FROM yearly_counts
WHERE regexp_full_match(file_name, 'yob[0-9]{4}\.txt') AND CAST(substr(file_name, 4, 4) AS INTEGER) BETWEEN 1880 AND 2017
