-- region_lookup: Check the region lookup and store it as the ``region`` table.
SELECT region_code, region_name FROM region_codes
