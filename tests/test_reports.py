"""Jobs whose output is partly open: audit log, size report, new-year merge."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tallyhouse.jobs import common, loads
from tallyhouse.sources.warehouse import Warehouse
from tests.compare import duck


def test_load_audit_log_numbers_every_file_in_load_order(spark, small_dir):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="audit-"))
    landings = common.yearly_landing(spark, small_dir), common.region_landing(spark, small_dir), common.lookup_table(spark, small_dir)
    rows = loads.record_file_loads(wh, *landings).orderBy("log_id").collect()
    con = duck(small_dir)
    years = con.sql(r"""
        SELECT CAST(substr(file_name, 4, 4) AS INTEGER) AS y, count(*) FROM yearly_counts
        WHERE regexp_full_match(file_name, 'yob[0-9]{4}\.txt') AND CAST(substr(file_name, 4, 4) AS INTEGER) <= 2017
        GROUP BY 1 ORDER BY 1""").fetchall()
    regions = con.sql("""
        SELECT c.region_code, count(*) FROM region_codes c JOIN region_counts r ON r.file_name = c.region_code || '.TXT'
        GROUP BY 1 ORDER BY 1""").fetchall()
    want = [(f"(ver 1.0) names_{y}", n) for y, n in years] + [(f"(ver 1.0) {c}", n) for c, n in regions]
    assert [r.log_id for r in rows] == list(range(1, len(want) + 1))
    assert [(r.log_entry, r.row_count) for r in rows] == want
    assert all(r.log_date is not None and r.log_date.microsecond == 0 for r in rows)
    # A second run continues the numbers and leaves the first run's rows alone.
    assert loads.record_file_loads(wh, *landings).agg(F.min("log_id")).first()[0] == len(want) + 1
    assert wh.read("load_audit").where(F.col("log_id") <= len(want)).orderBy("log_id").collect() == rows


def test_new_report_year_keeps_existing_ids(spark, small_dir):
    merged = {r.name_key: r for r in loads.upsert_new_report_year(spark, small_dir).collect()}
    wh = common.warehouse(spark, small_dir, "upsert-check")
    before = {r.name_key: r for r in common.national(spark, small_dir, wh).dimension.collect()}
    top = max(r.first_name_id for r in before.values())
    for key, old in before.items():
        assert merged[key].first_name_id == old.first_name_id
        assert merged[key].total_name_count >= old.total_name_count
    new = [r for k, r in merged.items() if k not in before]
    assert sorted(r.first_name_id for r in new) == list(range(top + 1, top + 1 + len(new)))
    assert all(r.first_report_year == 2018 for r in new)
    assert sorted(r.first_name_id for r in merged.values()) == list(range(1, len(merged) + 1))
