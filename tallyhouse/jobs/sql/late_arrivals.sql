-- late_arrivals: Rows that arrived more than seven days after the median arrival of their file.
WITH a AS (
  SELECT 'yearly_counts' AS source, file_name, first_name, name_count, received_at FROM yearly_counts
  UNION ALL SELECT 'region_counts', file_name, first_name, name_count, received_at FROM region_counts
),
o AS (SELECT source, file_name, received_at,
             row_number() OVER (PARTITION BY source, file_name ORDER BY received_at) AS pos,
             count(*) OVER (PARTITION BY source, file_name) AS n FROM a),
m AS (SELECT source, file_name, received_at AS median FROM o WHERE pos = (n + 1) // 2)
SELECT a.source, a.file_name, a.first_name, a.name_count, a.received_at,
       CAST(date_sub('day', m.median, a.received_at) AS INTEGER) AS days_late
FROM a JOIN m USING (source, file_name) WHERE a.received_at > m.median + INTERVAL 7 DAY
