"""Expand region counts into the birth detail and its range-partitioned copy.

Each region fact row of a source year with count ``c >= 1`` becomes
``min(c, cap)`` synthetic births numbered n = 1.., stamped at 1 January plus
``floor(n * 51 / 10)`` minutes.  Birth ids run 1..N ascending by source year
and then stamp; within one year the stamp grows with n.

Ids are computed, not sorted out.  Within a year, the count rows are ranked
1..R by (count descending, region, name key, gender), so the rows still
producing births at level n are exactly ranks 1..M(n), M(n) being the
number of rows with count >= n.  With S(n) = sum over rows of min(c, n - 1),
the births below level n, the birth of rank k at level n gets

    birth_id = base(year) + S(n) + k,

and ids of level n fill (base + S(n), base + S(n + 1)] without gaps.  S is looked
up in a list for the first levels, where nearly every count occurs.  Above them,
M is constant and S linear between two neighbouring distinct counts of a year, so
a short list of such segments gives both.  No birth row is joined or compared
with any other.  The task that stores a birth is plain arithmetic
too: count rows are dealt in rank order, with equal numbers of births to come,
and each task writes the births it expands.  Births are never shuffled or
sorted, the values of neighbouring births repeat and compress well, and a year
can be appended, replaced or resumed on its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.timeline import birth_stamp, minutes_offset, ntz, partition_no_of, range_partition_no, year_start
from tallyhouse.operators.expand import DEFAULT_CHUNK_ROWS, capped_count
from tallyhouse.operators.numbering import global_row_number_cached, partitions_for
from tallyhouse.operators.quality import IntegrityError, assert_unique_ids
from tallyhouse.plans import audit
from tallyhouse.schemas import DETAIL_COLUMNS, DETAIL_FIRST_YEAR, DETAIL_LAST_YEAR, EXPANSION_CAP
from tallyhouse.sources.warehouse import Warehouse

DETAIL_TABLE = "birth_detail"
PARTITIONED_TABLE = "birth_detail_pt"
SOURCE_YEAR = "source_year"
ROWS_PER_TASK = 2_000_000
# Levels of a year for which the births below them and the stamps are listed one by one.  They span 14 days, so their births stay in the year.
LISTED_LEVELS = 4096
DETAIL_SCHEMA = ("birth_ts timestamp_ntz, birth_id bigint, birth_year int, region_code string, "
                 "first_name_id int, name_key string, gender string, source_year int")
PARTITIONED_SCHEMA = ("birth_ts timestamp_ntz, birth_id bigint, birth_year int, region_code string, "
                      "first_name_id int, name_key string, gender string, partition_no int")


class YearAlreadyLoaded(RuntimeError):
    """The detail table already holds rows of the year being appended."""


def detail_source_rows(fact: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Region fact rows of the year range that produce births (count >= 1)."""
    return (fact.where(F.col("report_year").between(first_year, last_year) & (F.col("name_count") >= 1))
            .select(F.col("report_year").alias(SOURCE_YEAR), "region_code", "first_name_id",
                    "name_key", "gender", "name_count"))


def births_per_source_year(fact: DataFrame, first_year: int, last_year: int,
                           cap: int = EXPANSION_CAP) -> dict[int, int]:
    """Detail rows each source year will hold, computed from the counts alone."""
    rows = (detail_source_rows(fact, first_year, last_year).groupBy(SOURCE_YEAR)
            .agg(F.sum(capped_count("name_count", cap)).alias("births")).collect())
    return {int(r[SOURCE_YEAR]): int(r["births"]) for r in rows}


def _parallelism(df: DataFrame, births: int) -> int:
    floor = df.sparkSession.sparkContext.defaultParallelism
    return partitions_for(births, ROWS_PER_TASK, floor=floor)


def ranked_sources(fact: DataFrame, first_year: int, last_year: int,
                   cap: int = EXPANSION_CAP) -> tuple[DataFrame, DataFrame]:
    """Count rows with ``births`` (capped count) and ``rank`` 1..R within their year.

    Ranks follow (births descending, region, name key, gender) -- a key
    unique within a year -- and come from one global dense numbering, so a
    year holding most rows is still spread over many tasks.  Returns the
    ranked rows and the cached numbering behind them (release after use).
    """
    source = detail_source_rows(fact, first_year, last_year).withColumn("births", capped_count("name_count", cap))
    order = [F.col(SOURCE_YEAR).asc(), F.col("births").desc(), F.col("region_code").asc_nulls_first(),
             F.col("name_key").asc_nulls_first(), F.col("gender").asc_nulls_first()]
    numbered, cached = global_row_number_cached(source, order, "_g")
    # One row per source year: a bound set by the year range.
    year_first = numbered.groupBy(SOURCE_YEAR).agg(F.min("_g").alias("_g0"))
    ranked = (numbered.join(F.broadcast(year_first), SOURCE_YEAR)
              .withColumn("rank", F.col("_g") - F.col("_g0") + F.lit(1)).drop("_g0"))
    return ranked, cached


def level_segments(ranked: DataFrame) -> DataFrame:
    """Per source year and distinct count, the levels that end with it.

    On levels ``below`` + 1 .. ``births`` the same ``level_rows`` count rows
    still produce births, and the rows with smaller counts have produced
    ``under`` in total: M(n) = level_rows, S(n) = (n - 1) * level_rows + under.
    ``position`` counts a year's segments above the listed levels, which share
    position 1; ``rows_ahead`` and ``births_ahead`` belong to the count rows with larger counts.  A year of
    b births has fewer than sqrt(2 b) distinct counts, which bounds the table.
    """
    hist = ranked.groupBy(SOURCE_YEAR, "births").agg(F.count(F.lit(1)).alias("_h"), F.sum("births").alias("_hb"))
    up = Window.partitionBy(SOURCE_YEAR).orderBy("births")
    ahead = up.rowsBetween(1, Window.unboundedFollowing)
    return hist.select(
        SOURCE_YEAR, "births", (F.count_if(F.col("births") > LISTED_LEVELS).over(up) + 1).cast("int").alias("position"),
        F.coalesce(F.lag("births").over(up), F.lit(0).cast("long")).alias("below"),
        F.sum("_h").over(up.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("level_rows"),
        F.coalesce(F.sum("_h").over(ahead), F.lit(0)).alias("rows_ahead"),
        F.coalesce(F.sum("_hb").over(ahead), F.lit(0)).alias("births_ahead"),
        (F.sum("_hb").over(up.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_hb")).alias("under"))


def year_bases(per_year: dict[int, int], start: int) -> dict[int, int]:
    """Id before the first birth of each year when ids start at ``start``."""
    bases, running = {}, start - 1
    for year in sorted(per_year):
        bases[year] = running
        running += per_year[year]
    return bases


def _per_source_year(values: dict[int, int]) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for y, v in sorted(values.items()) for x in (y, v)]),
                        F.col(SOURCE_YEAR)).cast("long") if values else F.lit(0).cast("long")


def _level_lists(segments: DataFrame) -> DataFrame:
    """Per source year, ``_under`` with S(n) and ``_stamps`` of the listed levels, and ``_segments``: all listed levels as one, then those above."""
    listed = F.lit(LISTED_LEVELS).cast("long")
    none = F.lit(0).cast("long")
    every = F.sort_array(F.collect_list(F.struct("below", F.col("births").alias("top"), "level_rows", "under")))
    under = F.flatten(F.transform(F.filter("_all", lambda s: s["below"] < listed), lambda s: F.transform(
        F.sequence(s["below"] + 1, F.least(s["top"], listed)), lambda n: (n - 1) * s["level_rows"] + s["under"])))
    above = F.transform(F.filter("_all", lambda s: s["top"] > listed), lambda s: F.struct(
        F.greatest(s["below"], listed).alias("below"), s["top"].alias("top"), s["level_rows"].alias("level_rows"), s["under"].alias("under")))
    first = F.struct(none.alias("below"), listed.alias("top"), none.alias("level_rows"), none.alias("under"))
    stamps = F.transform(F.sequence(F.lit(1), F.lit(LISTED_LEVELS)), lambda n: birth_stamp(SOURCE_YEAR, n))
    return segments.groupBy(SOURCE_YEAR).agg(every.alias("_all")).select(
        SOURCE_YEAR, under.alias("_under"), stamps.alias("_stamps"), F.concat(F.array(first), above).alias("_segments"))


def births_from_ranks(ranked: DataFrame, segments: DataFrame, per_year: dict[int, int], start: int, num_partitions: int,
                      chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """One row per birth with its computed id.

    Each count row is cut into chunks of levels, and the chunks are dealt to
    tasks in rank order by the births before them, so every task expands
    about the same number.  Within its task a chunk is cut into its listed levels
    and its year's segments above them, on each of which the id grows evenly with
    the level.
    """
    base = _per_source_year(year_bases(per_year, start))
    lists = _level_lists(segments).withColumn("_base", base)
    last_chunk = F.floor((F.col("births") - 1) / F.lit(chunk_rows)).cast("long")
    before = (F.col("births_ahead") + (F.col("rank") - 1 - F.col("rows_ahead")) * F.col("births")
              + F.col("_chunk") * F.lit(chunk_rows))
    per_task = max(1, -(-sum(per_year.values()) // num_partitions))
    places = segments.select(SOURCE_YEAR, "births", "position", "rows_ahead",
                             (base - F.lit(start - 1) + F.col("births_ahead")).alias("births_ahead"))
    chunks = (ranked.join(F.broadcast(places), [SOURCE_YEAR, "births"])
              .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)))
              .withColumn("_task", F.floor(before / F.lit(per_task)).cast("int"))
              .select(SOURCE_YEAR, "rank", "births", "position", "region_code", "first_name_id", "name_key", "gender", "_chunk", "_task")
              .repartitionById(num_partitions, "_task").sortWithinPartitions(SOURCE_YEAR, "rank", "_chunk")
              .join(F.broadcast(lists), SOURCE_YEAR))
    lo = F.col("_chunk") * F.lit(chunk_rows) + F.lit(1)
    hi = F.least((F.col("_chunk") + F.lit(1)) * F.lit(chunk_rows), F.col("births"))
    # What births of a piece share is worked out before it is expanded.
    pieces = (chunks.withColumn("_piece", F.explode(F.sequence(F.lit(1), F.col("position")))).withColumn("_s", F.col("_segments")[F.col("_piece") - 1]).select(
        "region_code", "first_name_id", "name_key", "gender", SOURCE_YEAR, "_under", "_stamps", year_start(SOURCE_YEAR).alias("_start"), F.col("_s.level_rows").alias("_step"),
        (F.col("_base") + F.col("_s.under") + F.col("rank") - F.col("_s.level_rows")).alias("_id"),
        F.greatest(lo, F.col("_s.below") + 1).alias("_from"), F.least(hi, F.col("_s.top")).alias("_to"))
              .where(F.col("_from") <= F.col("_to")))
    births = pieces.withColumn("n", F.explode(F.sequence("_from", "_to")))
    listed = F.col("n") <= LISTED_LEVELS
    under = F.when(listed, F.col("_under")[F.col("n") - 1]).otherwise(F.col("n") * F.col("_step"))
    stamp = F.when(listed, F.col("_stamps")[F.col("n") - 1]).otherwise(F.timestamp_add("MINUTE", minutes_offset("n"), F.col("_start")))
    return births.select(
        stamp.alias("birth_ts"), (F.col("_id") + under).alias("birth_id"),
        F.when(listed, F.col(SOURCE_YEAR)).otherwise(F.year(stamp)).alias("birth_year"), "region_code", "first_name_id", "name_key", "gender", SOURCE_YEAR)


def numbered_births(fact: DataFrame, first_year: int = DETAIL_FIRST_YEAR, last_year: int = DETAIL_LAST_YEAR,
                    cap: int = EXPANSION_CAP, start: int = 1,
                    num_partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Births of the source years with ids ``start..``; returns the rows and a
    cached frame to release after their last use."""
    per_year = births_per_source_year(fact, first_year, last_year, cap)
    return _numbered_detail(fact, first_year, last_year, cap, start, per_year, num_partitions)


def _numbered_detail(fact: DataFrame, first_year: int, last_year: int, cap: int, start: int,
                     per_year: dict[int, int], num_partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    parts = num_partitions or _parallelism(fact, sum(per_year.values()))
    ranked, cached = ranked_sources(fact, first_year, last_year, cap)
    # Distinct ranks are what makes the ids unique.
    assert_unique_ids(ranked, "_g", "count row ranks")
    return births_from_ranks(ranked, level_segments(ranked), per_year, start, parts), cached


def in_id_order(numbered: DataFrame, start: int, births: int, parts: int) -> DataFrame:
    """``births`` rows with ids ``start..``, each task holding one contiguous, sorted range of equal size."""
    per_task = max(1, -(-births // parts))
    task = F.floor((F.col("birth_id") - F.lit(start)) / F.lit(per_task)).cast("int")
    return numbered.repartitionById(parts, task).sortWithinPartitions(SOURCE_YEAR, "birth_id")


def _store(warehouse: Warehouse, numbered_and_cache: tuple[DataFrame, DataFrame], mode: str, table: str = DETAIL_TABLE) -> None:
    """Write the births from the tasks that expand them."""
    numbered, cached = numbered_and_cache
    write = {"replace": warehouse.replace, "append": warehouse.append, "partitions": warehouse.overwrite_partitions}[mode]
    try:
        write(table, numbered, partition_by=[SOURCE_YEAR])
    finally:
        cached.unpersist()


def _audit_years(warehouse: Warehouse, per_year: dict[int, int], years: list[int],
                 start_id: int | None = None) -> int | None:
    """Audit one row per source year; returns the next log id when ``start_id`` is given."""
    units = [(f"birth_detail_{y}", y, per_year.get(y, 0)) for y in years]
    if units:
        audit.record(warehouse, warehouse.spark.createDataFrame(units, "unit string, unit_order int, row_count long"),
                     start_id=start_id)
    return None if start_id is None else start_id + len(units)


def read_detail(warehouse: Warehouse, table: str = DETAIL_TABLE) -> DataFrame:
    return warehouse.read(table, DETAIL_SCHEMA).select(*DETAIL_COLUMNS)


def build_birth_detail(warehouse: Warehouse, fact: DataFrame, first_year: int = DETAIL_FIRST_YEAR,
                       last_year: int = DETAIL_LAST_YEAR, cap: int = EXPANSION_CAP, table: str = DETAIL_TABLE) -> DataFrame:
    """Replace ``birth_detail``, or another `table`, with the births of ``[first_year, last_year]``."""
    per_year = births_per_source_year(fact, first_year, last_year, cap)
    numbered = _numbered_detail(fact, first_year, last_year, cap, 1, per_year)
    _store(warehouse, numbered, "replace", table)
    _audit_years(warehouse, per_year, sorted(per_year))
    return read_detail(warehouse, table)


def build_detail_range(warehouse: Warehouse, fact: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """The births of a range of years in a table of their own, which is named after the range; other tables stay as they are."""
    return build_birth_detail(warehouse, fact, first_year, last_year, table=f"{DETAIL_TABLE}_{first_year}_{last_year}")


def reset_birth_detail(warehouse: Warehouse) -> None:
    """Replace ``birth_detail`` with an empty table."""
    warehouse.replace(DETAIL_TABLE, warehouse.spark.createDataFrame([], DETAIL_SCHEMA), partition_by=[SOURCE_YEAR])


def loaded_years(warehouse: Warehouse) -> dict[int, int]:
    """Rows per source year in ``birth_detail``; reads only file metadata."""
    if not warehouse.exists(DETAIL_TABLE):
        return {}
    rows = warehouse.read(DETAIL_TABLE, DETAIL_SCHEMA).groupBy(SOURCE_YEAR).count().collect()
    return {int(r[SOURCE_YEAR]): int(r["count"]) for r in rows}


def _max_id(warehouse: Warehouse, up_to_year: int | None = None) -> int:
    if not warehouse.exists(DETAIL_TABLE):
        return 0
    table = warehouse.read(DETAIL_TABLE, DETAIL_SCHEMA)
    if up_to_year is not None:
        table = table.where(F.col(SOURCE_YEAR) <= up_to_year)
    return int(table.agg(F.max("birth_id")).first()[0] or 0)


def append_birth_detail_year(warehouse: Warehouse, fact: DataFrame, year: int,
                             cap: int = EXPANSION_CAP) -> DataFrame:
    """Append the births of one source year, ids continuing after the largest id.

    Fails, appending nothing, when the table already holds rows of that year.
    """
    if warehouse.exists(DETAIL_TABLE):
        present = warehouse.read(DETAIL_TABLE, DETAIL_SCHEMA).where(F.col(SOURCE_YEAR) == year).limit(1).count()
        if present:
            raise YearAlreadyLoaded(f"birth_detail already holds source year {year}")
    start = _max_id(warehouse) + 1
    per_year = births_per_source_year(fact, year, year, cap)
    if per_year.get(year, 0):
        numbered = _numbered_detail(fact, year, year, cap, start, per_year)
        _store(warehouse, numbered, "append")
    _audit_years(warehouse, per_year, [year])
    if not warehouse.exists(DETAIL_TABLE):
        reset_birth_detail(warehouse)
    return warehouse.read(DETAIL_TABLE, DETAIL_SCHEMA).where(F.col(SOURCE_YEAR) == year).select(*DETAIL_COLUMNS)


def build_birth_detail_by_slices(warehouse: Warehouse, fact: DataFrame, first_year: int = DETAIL_FIRST_YEAR,
                                 last_year: int = DETAIL_LAST_YEAR, cap: int = EXPANSION_CAP) -> DataFrame:
    """Append each source year in turn, ids continuing from the previous slice.

    Years already loaded are skipped, so a stopped run continues with the
    next year.  The count rows of all years are read and ranked once; the
    next id is carried from slice to slice.
    """
    per_year = births_per_source_year(fact, first_year, last_year, cap)
    loaded = loaded_years(warehouse)
    next_id = _max_id(warehouse) + 1
    next_log = audit.next_log_id(warehouse)
    todo = [year for year in range(first_year, last_year + 1) if year not in loaded]
    source, cached = ranked_sources(fact.where(F.col("report_year").isin(todo)), first_year, last_year, cap)
    ranked = source.persist()
    segments = level_segments(ranked).persist()
    try:
        assert_unique_ids(ranked, "_g", "count row ranks")
        for year in todo:
            births = per_year.get(year, 0)
            if births:
                of_year = F.col(SOURCE_YEAR) == year
                rows = births_from_ranks(ranked.where(of_year), segments.where(of_year), {year: births}, next_id, _parallelism(fact, births))
                warehouse.append(DETAIL_TABLE, rows, partition_by=[SOURCE_YEAR])
                next_id += births
            next_log = _audit_years(warehouse, per_year, [year], start_id=next_log)
    finally:
        for frame in (segments, ranked, cached):
            frame.unpersist()
    if not warehouse.exists(DETAIL_TABLE):
        reset_birth_detail(warehouse)
    return read_detail(warehouse)


def resume_birth_detail_load(warehouse: Warehouse, fact: DataFrame, first_year: int = DETAIL_FIRST_YEAR,
                             last_year: int = DETAIL_LAST_YEAR, cap: int = EXPANSION_CAP) -> DataFrame:
    """Finish an interrupted detail load so the table equals an uninterrupted one.

    A source year is complete when it holds exactly the births its counts
    give.  The run keeps the leading complete years, continues ids after the
    largest kept id, and replaces every later year of the range partition by
    partition (a partial year is overwritten).  A second run finds every
    year complete and writes nothing.
    """
    expected = births_per_source_year(fact, first_year, last_year, cap)
    actual = loaded_years(warehouse)
    last_complete = first_year - 1
    for year in range(first_year, last_year + 1):
        if actual.get(year, 0) != expected.get(year, 0):
            break
        last_complete = year
    todo = [y for y in range(last_complete + 1, last_year + 1)]
    if not todo:
        return read_detail(warehouse)
    stale = [y for y in todo if actual.get(y, 0) and not expected.get(y, 0)]
    if stale:
        raise IntegrityError(f"birth_detail holds rows for source years without births: {stale}")
    kept = sum(n for y, n in actual.items() if y <= last_complete)
    start = _max_id(warehouse, last_complete) + 1
    if start - 1 != kept:
        raise IntegrityError(f"kept birth ids are not dense: {kept} rows, largest id {start - 1}")
    births = sum(expected.get(y, 0) for y in todo)
    if births:
        todo_years = {y: expected[y] for y in todo if expected.get(y, 0)}
        numbered = _numbered_detail(fact, todo[0], todo[-1], cap, start, todo_years)
        _store(warehouse, numbered, "partitions")
    _audit_years(warehouse, expected, [y for y in todo if expected.get(y, 0)])
    return read_detail(warehouse)


def partitioned_rows(detail: DataFrame, boundaries: list[dt.datetime] | None = None) -> DataFrame:
    """Detail rows with birth year recomputed and their time-range partition number."""
    return (detail.select(*DETAIL_COLUMNS)
            .withColumn("birth_year", F.year("birth_ts"))
            .withColumn("partition_no", range_partition_no("birth_ts", boundaries)))


def build_partitioned_birth_detail(warehouse: Warehouse, detail: DataFrame,
                                   boundaries: list[dt.datetime] | None = None) -> DataFrame:
    """Copy the detail into ``birth_detail_pt``, partitioned by time range, ids kept.

    A stored file of the detail holds births of few years, so its rows go
    straight to their partition folders, with no shuffle and no sort.
    """
    assert_unique_ids(detail, "birth_id", "birth detail ids")
    warehouse.replace(PARTITIONED_TABLE, partitioned_rows(detail, boundaries), partition_by=["partition_no"])
    audit.record(warehouse, read_partitioned(warehouse).agg(F.count("*").alias("row_count"))
                 .select(F.lit(PARTITIONED_TABLE).alias("unit"), F.lit(0).alias("unit_order"), "row_count"))
    return read_partitioned(warehouse)


def read_partitioned(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(PARTITIONED_TABLE, PARTITIONED_SCHEMA).select(*DETAIL_COLUMNS, "partition_no")


def read_detail_time_range(table: DataFrame, lo: dt.datetime, hi: dt.datetime,
                           boundaries: list[dt.datetime] | None = None) -> DataFrame:
    """Rows with ``lo <= birth_ts < hi`` from the partitioned detail.

    A stamp filter alone cannot prune the derived partition column, so the
    partition range that can hold ``[lo, hi)`` is added as a partition
    filter; only those folders are listed and read.
    """
    if hi <= lo:
        return table.where(F.lit(False))
    p_lo = partition_no_of(lo, boundaries)
    p_hi = partition_no_of(hi - dt.timedelta(microseconds=1), boundaries)
    return table.where(F.col("partition_no").between(p_lo, p_hi)
                       & (F.col("birth_ts") >= ntz(lo)) & (F.col("birth_ts") < ntz(hi)))
