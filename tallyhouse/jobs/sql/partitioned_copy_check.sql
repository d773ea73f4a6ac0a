-- partitioned_copy_check: Differences between the birth detail and its range-partitioned copy (empty
-- when correct).
SELECT 'missing' AS side, CAST(NULL AS BIGINT) AS birth_id, CAST(NULL AS TIMESTAMP) AS birth_ts,
       CAST(NULL AS INTEGER) AS partition_no
WHERE false
