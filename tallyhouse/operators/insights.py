"""Name popularity analytics over the national and region facts.

Ranks and top-n lists avoid sorting a whole (year, gender) group in one
task: counts are first reduced to a histogram per group -- one row per
distinct count -- whose running sums give ranks and top-n thresholds, and
only then are rows joined back or filtered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _upper_gender(df: DataFrame) -> DataFrame:
    return df.withColumn("gender", F.upper("gender"))


def popularity_change(fact: DataFrame) -> DataFrame:
    """Per name, gender and year: the previous year's count and the change.

    The previous year is found by an equi-join on year - 1, so only the
    immediately preceding year counts.
    """
    cur = _upper_gender(fact).select("name_key", "gender", "report_year", "name_count")
    prev = cur.select("name_key", "gender", (F.col("report_year") + 1).alias("report_year"),
                      F.col("name_count").alias("prev_count"))
    return (cur.join(prev, ["name_key", "gender", "report_year"], "left")
            .withColumn("change", F.col("name_count") - F.col("prev_count")))


def count_ranks(df: DataFrame, group: list[str], count_col: str = "name_count") -> DataFrame:
    """Per group and count value: rank = 1 + rows of the group with a larger count."""
    hist = df.groupBy(*group, count_col).agg(F.count(F.lit(1)).alias("_rows"))
    larger = Window.partitionBy(*group).orderBy(F.col(count_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    return hist.select(*group, count_col, (F.coalesce(F.sum("_rows").over(larger), F.lit(0)) + 1).cast("int").alias("rank"))


def rank_by_year(fact: DataFrame) -> DataFrame:
    """Rank and share of every national row within its year and gender."""
    rows = _upper_gender(fact).select("report_year", "gender", "name_key", "name_count")
    group = ["report_year", "gender"]
    totals = rows.groupBy(*group).agg(F.sum(F.col("name_count").cast("long")).alias("_total"))
    ranked = rows.join(count_ranks(rows, group), group + ["name_count"]).join(totals, group)
    return ranked.select(*group, "name_key", "name_count", "rank",
                         F.try_divide("name_count", "_total").cast("double").alias("share"))


def top_n_per_group(df: DataFrame, group: list[str], n: int, count_col: str = "name_count",
                    key: str = "name_key") -> DataFrame:
    """The ``n`` rows with the largest count per group (ties by smallest key), ranked 1..n."""
    ranks = count_ranks(df, group, count_col)
    # The smallest count value whose rank is within n bounds the candidates:
    # only rows with rank <= n can be among the first n.
    cut = ranks.where(F.col("rank") <= n).groupBy(*group).agg(F.min(count_col).alias("_cut"))
    cand = df.join(cut, group).where(F.col(count_col) >= F.col("_cut")).drop("_cut")
    order = Window.partitionBy(*group).orderBy(F.col(count_col).desc(), F.col(key).asc())
    return cand.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n)


def top_names_per_year(fact: DataFrame, n: int = 10) -> DataFrame:
    rows = _upper_gender(fact).select("report_year", "gender", "name_key", "name_count")
    return top_n_per_group(rows, ["report_year", "gender"], n).select("report_year", "gender", "rank", "name_key", "name_count")


def peak_year(fact: DataFrame) -> DataFrame:
    """Per name and gender: year of the largest count (earliest on ties), that count, years present."""
    rows = _upper_gender(fact)
    best = F.max(F.struct(F.col("name_count"), (-F.col("report_year")).alias("neg_year")))
    agg = rows.groupBy("name_key", "gender").agg(best.alias("_best"), F.count(F.lit(1)).cast("int").alias("years"))
    return agg.select("name_key", "gender", (-F.col("_best.neg_year")).cast("int").alias("peak_year"),
                      F.col("_best.name_count").alias("peak_count"), "years")


def region_top_name(fact: DataFrame) -> DataFrame:
    """Per region, year and gender: the name with the largest count, ties to the smallest key.

    One grouped aggregation keeps the best (count, key) pair per group with
    map-side combining, so a large region is reduced before the shuffle.
    """
    rows = fact.select(F.upper("region_code").alias("region_code"), "report_year",
                       F.upper("gender").alias("gender"), "name_key", "name_count")
    best = F.min_by(F.struct("name_key", "name_count"),
                    F.struct((-F.col("name_count").cast("long")).alias("c"), F.col("name_key").alias("k")))
    return (rows.groupBy("region_code", "report_year", "gender").agg(best.alias("_b"))
            .select("region_code", "report_year", "gender", "_b.name_key", "_b.name_count"))


def region_share(fact: DataFrame) -> DataFrame:
    """Each region's share of a name's positive births in a year and gender.

    A group holds at most one row per region, so its window is bounded by
    the region count.
    """
    rows = (fact.where(F.col("name_count") > 0)
            .select("report_year", "name_key", F.upper("gender").alias("gender"),
                    F.upper("region_code").alias("region_code"), "name_count"))
    total = F.sum(F.col("name_count").cast("long")).over(Window.partitionBy("report_year", "name_key", "gender"))
    return rows.withColumn("share", (F.col("name_count") / total).cast("double"))


def births_per_region_year(fact: DataFrame, lookup: DataFrame) -> DataFrame:
    """Births and distinct names per region and year, with the region's display name."""
    rows = fact.select(F.upper("region_code").alias("region_code"), "report_year", "name_key",
                       F.col("name_count").cast("long").alias("name_count"))
    per_name = rows.groupBy("region_code", "report_year", "name_key").agg(F.sum("name_count").alias("c"))
    agg = per_name.groupBy("region_code", "report_year").agg(F.sum("c").alias("births"),
                                                             F.count(F.lit(1)).alias("names"))
    names = lookup.select(F.upper("region_code").alias("region_code"), "region_name")
    return agg.join(names, "region_code", "left").select("region_code", "report_year", "region_name",
                                                          "births", "names")


def national_region_reconciliation(national: DataFrame, region: DataFrame) -> DataFrame:
    """National count against the sum of region counts per year, name and gender."""
    key = ["report_year", "name_key", "gender"]
    nat = national.select("report_year", "name_key", F.upper("gender").alias("gender"),
                          F.col("name_count").alias("national_count"))
    reg = (region.groupBy("report_year", "name_key", F.upper("gender").alias("gender"))
           .agg(F.sum(F.col("name_count").cast("long")).alias("region_total")))
    both = nat.join(reg, key, "full")
    return both.select(*key, "national_count", "region_total",
                       (F.col("national_count").cast("long") - F.col("region_total")).alias("difference"),
                       F.coalesce(F.col("region_total") > F.col("national_count"), F.lit(False)).alias("over"))


def unisex_names(fact: DataFrame) -> DataFrame:
    """Names given to both genders: lifetime totals per gender and the minority share."""
    tot = fact.groupBy("name_key").agg(
        F.sum(F.when(F.upper("gender") == "F", F.col("name_count").cast("long"))).alias("female"),
        F.sum(F.when(F.upper("gender") == "M", F.col("name_count").cast("long"))).alias("male"))
    both = tot.where((F.col("female") > 0) & (F.col("male") > 0))
    return both.withColumn("minority_share", (F.least("female", "male")
                                              / (F.col("female") + F.col("male"))).cast("double"))


def new_names_per_year(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Names first reported in each year and the births they had that year."""
    first = dim.select("first_name_id", F.col("first_report_year").alias("report_year"))
    births = (fact.join(first, ["first_name_id", "report_year"])
              .groupBy("report_year").agg(F.sum(F.col("name_count").cast("long")).alias("first_year_births")))
    counts = first.groupBy("report_year").agg(F.count(F.lit(1)).alias("new_names"))
    return counts.join(births, "report_year", "left").select(
        "report_year", "new_names", F.coalesce("first_year_births", F.lit(0)).alias("first_year_births"))


def name_length_by_year(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Birth-weighted average name length per year and gender."""
    rows = fact.where(F.col("name_count") > 0).join(dim.select("first_name_id", "name_length"), "first_name_id")
    c = F.col("name_count").cast("long")
    return rows.groupBy("report_year", F.upper("gender").alias("gender")).agg(
        (F.sum(F.col("name_length") * c) / F.sum(c)).cast("double").alias("avg_length"),
        F.sum(c).alias("births"))


def region_gender_year_grid(fact: DataFrame, lookup: DataFrame, first_year: int = 1910,
                            last_year: int = 2018, genders: tuple[str, ...] = ("F", "M")) -> DataFrame:
    """Every lookup region x gender x year with its births from the fact, 0 where none.

    The grid is generated from the (small) lookup by exploding gender and
    year arrays, not by joining tables to themselves.
    """
    grid = lookup.select(
        "region_code",
        F.explode(F.array(*[F.lit(g) for g in genders])).alias("gender"),
    ).select("region_code", "gender",
             F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("report_year"))
    births = (fact.groupBy(F.upper("region_code").alias("_r"), F.upper("gender").alias("_g"), "report_year")
              .agg(F.sum(F.col("name_count").cast("long")).alias("births")))
    joined = grid.join(births, (F.upper(grid.region_code) == births._r) & (grid.gender == births._g)
                       & (grid.report_year == births.report_year), "left")
    return joined.select(grid.region_code, grid.gender, grid.report_year,
                         F.coalesce(births.births, F.lit(0).cast("long")).alias("births"))
