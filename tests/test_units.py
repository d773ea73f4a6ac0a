"""Operators on small rows built here; every name and count below is made up for the tests."""

import contextlib
import datetime as dt
import io
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import birth_stamp, name_length, range_partition_no
from tallyhouse.operators.deliveries import latest_per_key
from tallyhouse.operators.expand import expand_counts
from tallyhouse.operators.numbering import global_row_number
from tallyhouse.operators.quality import IntegrityError, assert_unique_ids, duplicate_id_count
from tallyhouse.operators.relational import filter_years
from tallyhouse.plans import detail as plan
from tallyhouse.plans.national import load_national_warehouse
from tallyhouse.plans.regional import load_region_warehouse
from tallyhouse.sources.landing import MissingSourceFile, tag_source_year
from tallyhouse.sources.warehouse import Warehouse

T0 = dt.datetime(2019, 1, 1)


def fresh_warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))


@pytest.mark.parametrize("year,n,want", [
    (1966, 5, dt.datetime(1966, 1, 1, 0, 25)),
    (1966, 50, dt.datetime(1966, 1, 1, 4, 15)),
    (1966, 103058, dt.datetime(1966, 12, 31, 23, 55)),
    (1966, 103059, dt.datetime(1967, 1, 1, 0, 0)),
    (1968, 103341, dt.datetime(1968, 12, 31, 23, 59)),
    (1968, 103342, dt.datetime(1969, 1, 1, 0, 4)),
    (1966, 10_000_000, dt.datetime(1966, 1, 1) + dt.timedelta(minutes=51_000_000)),
])
def test_birth_stamp_is_exact_and_truncated(spark, year, n, want):
    got = spark.range(1).select(birth_stamp(F.lit(year), F.lit(n)).alias("ts")).first()["ts"]
    assert got == want


@pytest.mark.parametrize("ts,want", [
    (dt.datetime(1965, 12, 31, 23, 59, 59), 1), (dt.datetime(1966, 1, 1), 2), (dt.datetime(1967, 1, 1), 3),
    (dt.datetime(2020, 1, 1), 56), (dt.datetime(2031, 1, 1), 56), (dt.datetime(1991, 6, 1, 12), 27),
])
def test_range_partition_number(spark, ts, want):
    got = spark.range(1).select(range_partition_no(F.lit(ts).cast("timestamp_ntz")).alias("p")).first()["p"]
    assert got == want


def test_name_length_ignores_trailing_spaces_only(spark):
    rows = spark.createDataFrame([("Ann  ",), (" Ann",)], "n string").select(name_length("n").alias("l")).collect()
    assert [r.l for r in rows] == [3, 4]


def test_expand_counts_edge_cases(spark):
    df = spark.createDataFrame([("a", 0), ("b", -1), ("c", None), ("d", 1), ("e", 5)], "k string, c int")
    out = expand_counts(df, "c", cap=3).groupBy("k").agg(F.count("*").alias("rows"), F.max("n").alias("top"))
    assert {r.k: (r.rows, r.top) for r in out.collect()} == {"d": (1, 1), "e": (3, 3)}


def test_expand_counts_chunked_equals_plain(spark):
    df = spark.createDataFrame([("a", 10), ("b", 7), ("b", 7), ("c", 1)], "k string, c int")
    chunked = expand_counts(df, "c", chunk_rows=3, num_partitions=4)
    got = sorted((r.k, r.n) for r in chunked.collect())
    want = sorted([("a", n) for n in range(1, 11)] + [("b", n) for n in range(1, 8)] * 2 + [("c", 1)])
    assert got == want


def test_filter_years_inclusive_and_empty_when_reversed(spark):
    df = spark.createDataFrame([(y,) for y in (1965, 1966, 2015, 2016)], "y int")
    assert sorted(r.y for r in filter_years(df, "y", 1966, 2015).collect()) == [1966, 2015]
    assert filter_years(df, "y", 2015, 1966).count() == 0


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_global_row_number_is_dense_and_ordered(spark, parts):
    data = [(i % 5, None if i % 11 == 0 else f"k{i % 13}", i) for i in range(200)] + [(2, "k1", 7)] * 3
    df = spark.createDataFrame(data, "a int, b string, c int").repartition(5)
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first(), F.col("c").asc_nulls_first()]
    out = global_row_number(df, order, "row_no", start=10, num_partitions=parts).collect()
    assert sorted(r.row_no for r in out) == list(range(10, 10 + len(data)))
    by_id = [(r.a, r.b, r.c) for r in sorted(out, key=lambda r: r.row_no)]
    assert by_id == sorted(data, key=lambda t: (t[0], t[1] is not None, t[1] or "", t[2]))


def test_duplicate_id_check(spark):
    dense = spark.range(1, 1001).repartition(4).sortWithinPartitions("id")
    assert duplicate_id_count(dense, "id") == 0
    shuffled = spark.range(1, 1001).repartition(3)
    assert duplicate_id_count(shuffled, "id") == 0
    dup = spark.range(1, 1001).union(spark.createDataFrame([(500,)], "id long"))
    assert duplicate_id_count(dup, "id") > 0
    with pytest.raises(IntegrityError):
        assert_unique_ids(dup, "id", "ids")


def test_latest_per_key_ties_yield_nothing(spark):
    rows = spark.createDataFrame([
        ("A", 1, T0), ("A", 2, T0 + dt.timedelta(days=3)),
        ("B", 1, T0), ("B", 2, T0),
        ("C", None, T0),
    ], "k string, v int, received_at timestamp_ntz")
    got = {(r.k, r.v) for r in latest_per_key(rows, ["k"]).collect()}
    assert got == {("A", 2), ("C", None)}


def test_tag_source_year(spark):
    df = spark.createDataFrame([("yob1966.txt",), ("yob1966.txt.bak",), ("YOB1966.TXT",), (None,)], "file_name string")
    got = [r.report_year for r in tag_source_year(df).collect()]
    assert got == [1966, None, None, None]


def _golden_landing(spark):
    yearly = [("yob1966.txt", "Mary", "F", 12), ("yob1966.txt", "John", "M", 10), ("yob1966.txt", "Jamie", "F", 5),
              ("yob1966.txt", "Jamie", "M", 6), ("yob1967.txt", "Mary", "F", 7), ("yob1967.txt", "Jamie", "F", 5),
              ("yob1967.txt", "Null", "M", 5)]
    region = [("AK.TXT", "AK", "F", 1966, "Mary", 2), ("AK.TXT", "AK", "M", 1966, "John", 3),
              ("AK.TXT", "AK", "F", 1967, "Mary", 1), ("AL.TXT", "AL", "F", 1966, "Mary", 10),
              ("AL.TXT", "AL", "F", 1966, "JAMIE", 1), ("AL.TXT", "AL", "M", 1967, "Zed", 5),
              ("AL.TXT", "AL", "F", 1967, "Jamie", 0)]
    y = spark.createDataFrame([r + (T0,) for r in yearly],
                              "file_name string, first_name string, gender string, name_count int, received_at timestamp_ntz")
    r = spark.createDataFrame([r + (T0,) for r in region],
                              "file_name string, region_code string, gender string, birth_year int, first_name string, "
                              "name_count int, received_at timestamp_ntz")
    lookup = spark.createDataFrame([("AK", "Alpha"), ("AL", "Beta")], "region_code string, region_name string")
    return y, r, lookup


def test_golden_warehouse_end_to_end(spark):
    wh = fresh_warehouse(spark)
    y, r, lookup = _golden_landing(spark)
    nat = load_national_warehouse(wh, y, 1966, 1967)
    dim = {row.name_key: (row.first_name_id, row.name_length, row.first_report_year, row.last_report_year,
                          row.total_name_count) for row in nat.dimension.collect()}
    assert dim == {"jamie": (1, 5, 1966, 1967, 16), "john": (2, 4, 1966, 1966, 10),
                   "mary": (3, 4, 1966, 1967, 19), "null": (4, 4, 1967, 1967, 5)}
    fact = nat.fact.agg(F.count("*"), F.sum("name_count")).first()
    assert tuple(fact) == (7, 50)
    reg = load_region_warehouse(wh, r, lookup, nat.dimension)
    assert tuple(reg.fact.agg(F.count("*"), F.sum("name_count")).first()) == (6, 17)
    assert [row.first_name for row in reg.dropped.collect()] == ["Zed"]
    detail = plan.build_birth_detail(wh, reg.fact, 1966, 1967).orderBy("birth_id").collect()
    assert [d.birth_id for d in detail] == list(range(1, 18))
    first_four = [(d.region_code, d.first_name_id, d.gender) for d in detail[:4]]
    # ties at one stamp: larger counts first, then region, name and gender
    assert first_four == [("AL", 3, "F"), ("AK", 2, "M"), ("AK", 3, "F"), ("AL", 1, "F")]
    assert detail[15].birth_ts == dt.datetime(1966, 1, 1, 0, 51)
    assert detail[16].birth_ts == dt.datetime(1967, 1, 1, 0, 5) and detail[16].region_code == "AK"
    pt = plan.build_partitioned_birth_detail(wh, plan.read_detail(wh))
    assert sorted({(row.partition_no) for row in pt.collect()}) == [2, 3]
    audit = wh.read("load_audit").orderBy("log_id").collect()
    assert [a.log_id for a in audit] == list(range(1, len(audit) + 1))
    assert audit[0].log_entry == "(ver 1.0) names_1966"


def test_slices_resume_and_append_match_one_build(spark):
    wh = fresh_warehouse(spark)
    y, r, lookup = _golden_landing(spark)
    nat = load_national_warehouse(wh, y, 1966, 1967)
    reg = load_region_warehouse(wh, r, lookup, nat.dimension)
    whole = sorted(tuple(x) for x in plan.build_birth_detail(wh, reg.fact, 1966, 1967).collect())
    plan.reset_birth_detail(wh)
    sliced = sorted(tuple(x) for x in plan.build_birth_detail_by_slices(wh, reg.fact, 1966, 1967).collect())
    assert sliced == whole
    with pytest.raises(plan.YearAlreadyLoaded):
        plan.append_birth_detail_year(wh, reg.fact, 1967)
    # a stop in the middle of 1966: keep its first five births only
    plan.reset_birth_detail(wh)
    partial = plan.numbered_births(reg.fact, 1966, 1966)[0].where(F.col("birth_id") <= 5)
    wh.append(plan.DETAIL_TABLE, partial, partition_by=[plan.SOURCE_YEAR])
    resumed = sorted(tuple(x) for x in plan.resume_birth_detail_load(wh, reg.fact, 1966, 1967).collect())
    assert resumed == whole
    again = sorted(tuple(x) for x in plan.resume_birth_detail_load(wh, reg.fact, 1966, 1967).collect())
    assert again == whole


def test_missing_year_file_fails_before_writing(spark):
    wh = fresh_warehouse(spark)
    y, _, _ = _golden_landing(spark)
    with pytest.raises(MissingSourceFile):
        load_national_warehouse(wh, y, 1965, 1967)
    assert not wh.exists("first_name")


def test_duplicate_keys_and_bad_rows_are_quarantined(spark):
    wh = fresh_warehouse(spark)
    rows = [("yob1966.txt", "Ann", "F", 5), ("yob1966.txt", "ANN ", "f", 6), ("yob1966.txt", "", "F", 5),
            ("yob1966.txt", "Bo", None, 5), ("yob1966.txt", "X" * 256, "FF", 5), ("yob1966.txt", "Cy", "M", 7),
            ("yob1966.txt", "Cy", "M", 7)]
    y = spark.createDataFrame([r + (T0,) for r in rows],
                              "file_name string, first_name string, gender string, name_count int, received_at timestamp_ntz")
    nat = load_national_warehouse(wh, y, 1966, 1966)
    assert [(r.name_key, r.name_count) for r in nat.fact.collect()] == [("cy", 7)]
    rules = sorted((r.first_name[:3] if r.first_name else r.first_name, r.rule) for r in nat.quarantine.collect())
    assert rules == [("", "required"), ("ANN", "duplicate_key"), ("Ann", "duplicate_key"), ("Bo", "required"),
                     ("XXX", "width")]


def test_partitioned_read_prunes_partitions(spark):
    wh = fresh_warehouse(spark)
    y, r, lookup = _golden_landing(spark)
    nat = load_national_warehouse(wh, y, 1966, 1967)
    reg = load_region_warehouse(wh, r, lookup, nat.dimension)
    pt = plan.build_partitioned_birth_detail(wh, plan.build_birth_detail(wh, reg.fact, 1966, 1967))
    rng = plan.read_detail_time_range(pt, dt.datetime(1967, 1, 1), dt.datetime(1968, 1, 1))
    assert rng.count() == 1
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        rng.explain("formatted")
    scan = [line for line in buf.getvalue().splitlines() if line.startswith("PartitionFilters")]
    assert scan and "partition_no" in scan[0] and ">= 3" in scan[0] and "<= 3" in scan[0]


def test_host_collation_ids_are_dense_in_case_insensitive_order(spark):
    from tallyhouse.jobs.loads import host_collation_ids

    names = ["Zed", "abe", "Aaron", "mary", "Maryann", "bo"]
    dim = spark.createDataFrame([(n.lower(), n) for n in names], "name_key string, first_name string")
    got = [r.first_name for r in sorted(host_collation_ids(dim).collect(), key=lambda r: r.first_name_id)]
    assert got == sorted(names, key=str.lower)


def test_empty_range_gives_empty_tables(spark):
    wh = fresh_warehouse(spark)
    fact = spark.createDataFrame([(1950, "AA", 1, "n1", "F", 5), (1966, "AA", 1, "n1", "F", 0)],
                                 "report_year int, region_code string, first_name_id int, name_key string, "
                                 "gender string, name_count int")
    detail = plan.build_birth_detail(wh, fact, 1966, 1967)
    assert detail.count() == 0
    assert plan.build_partitioned_birth_detail(wh, detail).count() == 0
