"""Properties of the birth expansion on random made-up counts, and plan shape checks."""

import contextlib
import datetime as dt
import io
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions.timeline import partition_no_of
from tallyhouse.operators import numbering
from tallyhouse.operators.quality import differing_rows
from tallyhouse.operators.star import key_lookup
from tallyhouse.plans import detail as plan
from tallyhouse.plans import national, regional
from tallyhouse.sources.warehouse import OPEN_FILES, Warehouse

FACT_SCHEMA = ("report_year int, region_code string, first_name_id int, name_key string, gender string, "
               "name_count int")

fact_rows = st.lists(
    st.tuples(st.integers(1965, 1968), st.sampled_from(["AA", "AB", "qa"]), st.integers(1, 4),
              st.sampled_from(["F", "M"]), st.one_of(st.none(), st.integers(-2, 60))),
    min_size=1, max_size=12, unique_by=lambda t: (t[0], t[1].upper(), t[2], t[3]))


@settings(max_examples=8, deadline=None)
@given(rows=fact_rows, parts=st.integers(1, 5))
def test_detail_ids_dense_and_regroup_to_counts(spark, rows, parts):
    data = [(y, r, k, f"n{k}", g, c) for y, r, k, g, c in rows]
    fact = spark.createDataFrame(data, FACT_SCHEMA)
    out = plan.numbered_births(fact, 1966, 1967, num_partitions=parts)[0].collect()
    expected = {}
    for y, r, k, g, c in rows:
        if 1966 <= y <= 1967 and c is not None and c >= 1:
            expected[(y, r, k, g)] = c
    assert sorted(o.birth_id for o in out) == list(range(1, sum(expected.values()) + 1))
    got = {}
    for o in out:
        key = (o.source_year, o.region_code, o.first_name_id, o.gender)
        got[key] = got.get(key, 0) + 1
    assert got == expected
    ordered = sorted(out, key=lambda o: o.birth_id)
    assert [(o.source_year, o.birth_ts) for o in ordered] == sorted((o.source_year, o.birth_ts) for o in out)
    counts = {(y, r, k, g): min(c, 10_000_000) for y, r, k, g, c in rows if c is not None and c >= 1}
    by_stamp = {}
    for o in ordered:
        by_stamp.setdefault((o.source_year, o.birth_ts), []).append(
            (-counts[(o.source_year, o.region_code, o.first_name_id, o.gender)], o.region_code, f"n{o.first_name_id}",
             o.gender))
    assert all(v == sorted(v) for v in by_stamp.values())
    for o in out:
        assert o.birth_ts >= dt.datetime(o.source_year, 1, 1) and o.birth_year == o.birth_ts.year


def _plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_detail_plan_has_no_nested_loop_python_or_product(spark):
    fact = spark.createDataFrame([(1966, "AA", 1, "n1", "F", 30), (1967, "AB", 2, "n2", "M", 7)], FACT_SCHEMA)
    text = _plan_text(plan.numbered_births(fact, 1966, 2015, num_partitions=4)[0])
    for bad in ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text
    assert "rangepartitioning" in text.lower()
    # single-partition exchanges carry only the per-partition counts of the ranking
    single = [line for line in text.splitlines() if "SinglePartition" in line]
    assert len(single) <= 2


def test_fact_filters_reach_the_scan(spark, tmp_path):
    fact = spark.createDataFrame([(1966, "AA", 1, "n1", "F", 30)], FACT_SCHEMA)
    fact.write.parquet(str(tmp_path / "fact"))
    stored = spark.read.parquet(str(tmp_path / "fact"))
    text = _plan_text(plan.detail_source_rows(stored, 1966, 2015))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "GreaterThanOrEqual(report_year,1966)" in pushed[0] and "GreaterThanOrEqual(name_count,1)" in pushed[0]


def test_births_are_stored_in_equal_id_ranges_and_never_joined(spark):
    tiny = [(1966, "AB", k, f"n{k}", "F", 5) for k in range(2, 2002)]
    fact = spark.createDataFrame([(1966, "AA", 1, "n1", "F", 390_000), *tiny], FACT_SCHEMA)
    births = plan.numbered_births(fact, 1966, 1966, num_partitions=8)[0]
    assert "Join" not in _plan_text(births).split("Generate")[0]
    tasks = (plan.in_id_order(births, 1, 400_000, 8).groupBy(F.spark_partition_id().alias("task"))
             .agg(F.count("*").alias("rows"), F.min("birth_id").alias("lo"), F.max("birth_id").alias("hi")).collect())
    assert sorted((t.lo, t.hi, t.rows) for t in tasks) == [(k * 50_000 + 1, (k + 1) * 50_000, 50_000) for k in range(8)]


def test_births_are_neither_shuffled_nor_sorted(spark, tmp_path):
    fact = spark.createDataFrame([(1966, "AA", 1, "n1", "F", 150_000), (1967, "AB", 2, "n2", "M", 7)], FACT_SCHEMA)
    above = _plan_text(plan.numbered_births(fact, 1966, 1967, num_partitions=4)[0]).split("Generate")[0]
    assert "Exchange" not in above and "Sort" not in above
    wh = Warehouse(spark, str(tmp_path))
    plan.build_partitioned_birth_detail(wh, plan.build_birth_detail(wh, fact, 1966, 1967))
    # Two tasks or more write the births of 1966, each its own part.
    parts = wh.read(plan.DETAIL_TABLE).groupBy(F.input_file_name()).count().collect()
    assert len(parts) >= 3 and max(p["count"] for p in parts) <= 2 * plan.DEFAULT_CHUNK_ROWS


def test_equal_id_ranges_are_not_compared_row_by_row(spark):
    left = spark.range(200_000).selectExpr("id as birth_id", "if(id = 7, null, id % 9) as v")
    changed = left.withColumn("v", F.when(F.col("birth_id") == 70_000, 100).otherwise(F.col("v")))
    a, b = differing_rows(left, left.repartition(3), "birth_id", ["birth_id", "v"])
    assert a.count() == b.count() == 0
    a, b = differing_rows(left, changed, "birth_id", ["birth_id", "v"])
    assert a.count() == b.count() == 65_536 and a.exceptAll(b).count() == 1
    twice = left.union(left.where("birth_id = 150000"))
    assert differing_rows(left, twice, "birth_id", ["birth_id", "v"])[1].count() == 65_537


def test_repeated_lines_and_keys_take_one_shuffle(spark):
    lines = spark.createDataFrame([("QA.TXT", "QA", "F", 2000, "Ada", 5)] * 2, "file_name string, region_code string, gender string, birth_year int, first_name string, name_count int")
    lookup = spark.createDataFrame([("QA", "One")], "region_code string, region_name string")
    landing = lines.withColumn("received_at", F.lit("2020-01-01").cast("timestamp_ntz"))
    flagged = regional.validate_region(regional.region_rows(landing, lookup))
    assert flagged.count() == 1
    text = _plan_text(flagged).split("== Initial Plan ==")[0]
    assert sum("hashpartitioning(" in line and "name_key" in line for line in text.splitlines()) == 1


def test_names_are_joined_without_dealing_the_lines_again(spark):
    lines = [("yob2000.txt", "Ada", "F", 5)] * 3 + [("yob2000.txt", "ADA ", "f", None)] * 2 + [("yob2000.txt", None, "M", 7)] * 2 + [("yob2000.txt", "Bo", "M", 8)]
    landing = (spark.createDataFrame(lines, "file_name string, first_name string, gender string, name_count int")
               .withColumn("received_at", F.lit("2020-01-01").cast("timestamp_ntz")))
    flagged = national.validate_national(national.national_rows(landing, 2000, 2000))
    assert sorted((r.first_name or "", r.name_count or 0, r.rules) for r in flagged.collect()) == [
        ("", 7, ["required"]), ("ADA ", 0, ["required"]), ("Ada", 5, []), ("Bo", 8, [])]
    names = spark.createDataFrame([("ada", 1), ("bo", 2)], "name_key string, first_name_id int")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        text = _plan_text(key_lookup(flagged, names))
    finally:
        spark.conf.set(setting, before)
    # One for the lines and one for the names.
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.MULTILINE)) == 2


def test_what_births_share_is_worked_out_before_they_are_expanded(spark):
    fact = spark.createDataFrame([(1966, "AA", 1, "n1", "F", 30), (1967, "AB", 2, "n2", "M", 7)], FACT_SCHEMA)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        plan.numbered_births(fact, 1966, 1967, num_partitions=4)[0].explain()
    per_birth = out.getvalue().split("Generate")[0]
    assert "timestampadd" in per_birth and "make_timestamp" not in per_birth and "element_at" not in per_birth


def test_ids_continue_from_listed_levels_to_those_above(spark):
    counts = {"a": 70_000, "b": 5_000, "c": plan.LISTED_LEVELS + 1, "d": plan.LISTED_LEVELS, "e": 5_000, "f": 7}
    fact = spark.createDataFrame([(1966, "AA", i, name, "F", c) for i, (name, c) in enumerate(counts.items())], FACT_SCHEMA)
    births = plan.numbered_births(fact, 1966, 1966, num_partitions=3)[0].select("birth_id", "name_key").collect()
    ranked = sorted(counts, key=lambda name: (-counts[name], name))
    expected = [name for n in range(1, 70_001) for name in ranked if counts[name] >= n]
    assert sorted(map(tuple, births)) == list(enumerate(expected, 1))


def test_count_rows_are_cut_and_expanded_in_generated_code(spark):
    fact = spark.createDataFrame([(1966, "AA", 1, "n1", "F", 30), (1967, "AB", 2, "n2", "M", 7)], FACT_SCHEMA)
    setting = "spark.sql.adaptive.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    out = io.StringIO()
    try:
        with contextlib.redirect_stdout(out):
            plan.numbered_births(fact, 1966, 1967, num_partitions=4)[0].explain()
    finally:
        spark.conf.set(setting, before)
    steps = [line for line in out.getvalue().splitlines() if " Generate explode" in line]
    # A star marks steps with generated code; the others copy each row with its year's lists.
    assert len(steps) >= 3 and all("*(" in line.split("Generate")[0] for line in steps)


def test_one_task_can_write_to_every_time_partition_without_sorting():
    assert partition_no_of(dt.datetime(9999, 1, 1)) <= OPEN_FILES


def test_sorted_rows_of_a_task_are_bounded(spark):
    frame = spark.range(1)
    assert numbering.sort_partitions(frame, numbering.SORTED_ROWS) is None
    assert numbering.sort_partitions(frame, 100 * numbering.SORTED_ROWS) == 100
    lines = spark.createDataFrame([("QA.TXT", "QA", "F", 2000, f"n{k}", 5) for k in range(300)], "file_name string, region_code string, gender string, birth_year int, first_name string, name_count int")
    lookup = spark.createDataFrame([("QA", "One")], "region_code string, region_name string")
    landing = lines.withColumn("received_at", F.lit("2020-01-01").cast("timestamp_ntz"))
    dealt = regional.region_rows(landing, lookup, parts=20).groupBy(F.spark_partition_id()).count().collect()
    assert len(dealt) > 8 and sum(d["count"] for d in dealt) == 300


def test_stamps_continue_from_listed_levels_to_those_above(spark, capsys):
    top = plan.LISTED_LEVELS + 120_000
    fact = spark.createDataFrame([(1966, "AA", 1, "n1", "F", top)], FACT_SCHEMA)
    births = plan.numbered_births(fact, 1966, 1966, num_partitions=3)[0]
    # A list lookup is cheaper than time arithmetic for every birth.
    births.explain()
    assert "_stamps" in capsys.readouterr().out.split("Generate")[0]
    n = F.col("birth_id")
    minutes = F.floor(n * 51 / 10).cast("long")
    wrong = births.where((F.col("birth_ts") != F.timestamp_add("MINUTE", minutes, F.lit("1966-01-01").cast("timestamp_ntz"))) | (F.year("birth_ts") != F.col("birth_year")))
    assert births.count() == top and wrong.count() == 0
