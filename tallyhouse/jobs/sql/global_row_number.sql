-- global_row_number: Every region landing row numbered 1..N in one global order, nulls first.
SELECT file_name, region_code, gender, birth_year, first_name, name_count, received_at,
       row_number() OVER (ORDER BY birth_year NULLS FIRST, region_code NULLS FIRST, gender NULLS FIRST,
                          first_name NULLS FIRST, name_count NULLS FIRST, received_at NULLS FIRST,
                          file_name NULLS FIRST) AS row_no
FROM region_counts
