"""How names come, spread, change and go: reports over the yearly facts.

Every report first sums counts to one row for each name and year, region or
decade, so that what a window or an array then holds of one name is bounded by
the number of years or regions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def _births() -> Column:
    return F.sum(F.col("name_count").cast("long"))


def _given(fact: DataFrame) -> DataFrame:
    """Rows with births, with codes and genders in upper case."""
    upper = {c: F.upper(c) for c in ("gender", "region_code") if c in fact.columns}
    return fact.where(F.col("name_count") > 0).withColumns(upper)


def _decade() -> Column:
    return (F.floor(F.col("report_year") / 10) * 10).cast("int").alias("decade")


def birth_year_quartiles(national: DataFrame) -> DataFrame:
    """The earliest years by whose end a quarter, half and three quarters of a name's births had occurred.

    Four times the running sum is compared with the total, so nothing is rounded.
    """
    yearly = _given(national).groupBy("name_key", "gender", "report_year").agg(_births().alias("n"))
    bearers = Window.partitionBy("name_key", "gender")
    summed = yearly.withColumns({"births": F.sum("n").over(bearers), "so_far": F.sum("n").over(bearers.orderBy("report_year"))})
    reached = [F.min(F.when(F.col("so_far") * 4 >= F.col("births") * k, F.col("report_year"))).alias(name)
               for k, name in ((1, "q1_year"), (2, "median_year"), (3, "q3_year"))]
    return summed.groupBy("name_key", "gender").agg(F.max("births").alias("births"), *reached)


def usage_spells(national: DataFrame) -> DataFrame:
    """Each unbroken run of years in which a name was given, with the years of absence before it."""
    yearly = _given(national).groupBy("name_key", "report_year").agg(_births().alias("n"))
    by_year = Window.partitionBy("name_key").orderBy("report_year")
    runs = (yearly.withColumn("run", F.col("report_year") - F.row_number().over(by_year)).groupBy("name_key", "run")
            .agg(F.min("report_year").alias("first_year"), F.max("report_year").alias("last_year"), F.sum("n").alias("births")))
    by_run = Window.partitionBy("name_key").orderBy("first_year")
    return runs.select("name_key", F.row_number().over(by_run).alias("spell"), "first_year", "last_year", "births",
                       (F.col("first_year") - F.lag("last_year").over(by_run) - 1).alias("absent_years"))


def spread_across_regions(regional: DataFrame, lookup: DataFrame, first_year: int = 1880, last_year: int = 2018) -> DataFrame:
    """Where and when a name was first given, and the year by which more than half of the lookup's regions had given it."""
    codes = lookup.select(F.upper("region_code").alias("region_code")).distinct()
    yearly = (_given(regional).where(F.col("report_year").between(first_year, last_year)).join(codes, "region_code", "left_semi")
              .groupBy("name_key", "region_code", "report_year").agg(_births().alias("n")))
    start = yearly.groupBy("name_key", "region_code").agg(F.min(F.struct("report_year", (-F.col("n")).alias("less"), "region_code")).alias("start"))
    half = codes.count() // 2
    names = start.groupBy("name_key").agg(F.min("start").alias("first"), F.sort_array(F.collect_list("start.report_year")).alias("years"))
    return names.select("name_key", F.col("first.report_year").alias("first_year"), F.col("first.region_code").alias("first_region"),
                        F.size("years").alias("regions"), F.get("years", F.lit(half)).alias("majority_year"))


def diversity_by_year(national: DataFrame) -> DataFrame:
    """How many names cover half of a year's births, and how many equally common names would be as diverse.

    Both come from a histogram of counts: of names with the same count, only as
    many are taken as the half still needs.
    """
    group = ["report_year", "gender"]
    counts = _given(national).groupBy(*group, F.col("name_count").cast("long").alias("c")).agg(F.count("*").alias("m"))
    whole, larger = Window.partitionBy(*group), Window.partitionBy(*group).orderBy(F.desc("c"))
    summed = counts.withColumns({"births": F.sum(F.expr("c * m")).over(whole), "names_so_far": F.sum("m").over(larger),
                                 "births_so_far": F.sum(F.expr("c * m")).over(larger)})
    needed = F.expr("names_so_far - m + ceil((births - 2 * (births_so_far - c * m)) / (2 * c))")
    return summed.groupBy(*group).agg(
        F.sum("m").alias("names"), F.max("births").alias("births"),
        # The largest count with which half is reached.
        F.max(F.when(F.col("births_so_far") * 2 >= F.col("births"), F.struct("c", needed.alias("k"))))["k"].cast("int").alias("names_for_half"),
        (F.max("births").cast("double") ** 2 / F.sum(F.expr("cast(c as double) * c * m"))).alias("effective_names"))


def leading_gender_changes(national: DataFrame) -> DataFrame:
    """Decades in which a name was given mostly to the other gender than in the last decade that had a leader."""
    def births_of(gender: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("gender") == gender, F.col("name_count").cast("long"))), F.lit(0).cast("long"))

    led = (_given(national).where(F.col("gender").isin("F", "M")).groupBy("name_key", _decade()).agg(births_of("F").alias("female"), births_of("M").alias("male"))
           .where("female != male").withColumn("to_gender", F.when(F.col("female") > F.col("male"), "F").otherwise("M")))
    before = F.lag("to_gender").over(Window.partitionBy("name_key").orderBy("decade"))
    return led.withColumn("from_gender", before).where("from_gender != to_gender").select("name_key", "decade", "from_gender", "to_gender", "female", "male")


def distinctive_names(regional: DataFrame, k: int = 10) -> DataFrame:
    """The `k` names of each region and decade whose births exceed most what the region's size and the name's frequency lead to expect.

    Within a decade all differences have the same denominator, so their
    numerators, whole numbers, are compared.
    """
    births = _given(regional).groupBy("region_code", _decade(), "name_key").agg(_births().alias("births"))
    names = births.groupBy("decade", "name_key").agg(F.sum("births").alias("of_name"))
    regions = births.groupBy("decade", "region_code").agg(F.sum("births").alias("of_region"))
    decades = regions.groupBy("decade").agg(F.sum("of_region").alias("of_all"))
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("births", "of_name", "of_region", "of_all")}
    excess = wide["births"] * wide["of_all"] - wide["of_region"] * wide["of_name"]
    rated = births.join(names, ["decade", "name_key"]).join(regions, ["decade", "region_code"]).join(decades, "decade").withColumn("excess", excess)
    order = Window.partitionBy("region_code", "decade").orderBy(F.desc("excess"), "name_key")
    return (rated.where("excess > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("region_code", "decade", "rank", "name_key", "births",
                    (F.col("of_region").cast("double") * F.col("of_name") / F.col("of_all")).alias("expected")))


def naming_similarity(regional: DataFrame) -> DataFrame:
    """The cosine of every two regions' births per name and gender, and how many of these they share.

    Each name adds the products of the regions that gave it, so the work follows
    the names in use; pairs of regions without a common name get 0.
    """
    totals = _given(regional).groupBy("region_code", "name_key", "gender").agg(_births().cast("decimal(18,0)").alias("n"))
    norms = totals.groupBy("region_code").agg(F.sqrt(F.sum(F.col("n") * F.col("n")).cast("double")).alias("norm"))
    # One entry for each region that gave the name.
    givers = totals.groupBy("name_key", "gender").agg(F.sort_array(F.collect_list(F.struct("region_code", "n"))).alias("givers"))
    pairs = (givers.select("givers", F.posexplode("givers").alias("k", "a")).select("a", F.explode(F.expr("slice(givers, k + 2, size(givers))")).alias("b"))
             .groupBy(F.col("a.region_code").alias("region_a"), F.col("b.region_code").alias("region_b"))
             .agg(F.sum(F.col("a.n") * F.col("b.n")).cast("double").alias("product"), F.count("*").alias("shared")))
    regions = norms.agg(F.collect_list("region_code").alias("codes"))
    every = regions.select("codes", F.explode("codes").alias("region_a")).select("region_a", F.explode("codes").alias("region_b")).where("region_a < region_b")
    norm_a, norm_b = (norms.select(F.col("region_code").alias(f"region_{x}"), F.col("norm").alias(f"norm_{x}")) for x in "ab")
    return (every.join(pairs, ["region_a", "region_b"], "left").join(norm_a, "region_a").join(norm_b, "region_b")
            .select("region_a", "region_b", F.coalesce(F.col("product") / (F.col("norm_a") * F.col("norm_b")), F.lit(0.0)).alias("similarity"),
                    F.coalesce("shared", F.lit(0).cast("long")).alias("shared_names")))


def births_cut_by_cap(regional: DataFrame, first_year: int, last_year: int, cap: int) -> DataFrame:
    """Counts above the expansion cap, with the births that the detail therefore lacks."""
    return (regional.where(F.col("report_year").between(first_year, last_year) & (F.col("name_count") > cap))
            .select("report_year", F.upper("region_code").alias("region_code"), "name_key", F.upper("gender").alias("gender"), "name_count",
                    (F.col("name_count").cast("long") - cap).alias("cut_births")))


def _one_deleted(name: Column) -> Column:
    """A name, and what is left of it without any one of its characters."""
    without = F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(name), F.lit(1))),
                          lambda k: F.concat(F.substr(name, F.lit(1), k - 1), F.substr(name, k + 1)))
    return F.array_distinct(F.concat(F.array(name), without))


def suggested_names(dropped: DataFrame, dimension: DataFrame) -> DataFrame:
    """For each name key of `dropped` count rows, the most common name of the dimension that is one edit away.

    Two names one insertion, deletion or replacement apart are equal once a
    character is taken from one or both of them.  So only names that meet in such
    a shortened form are compared, and none is missed.
    """
    unknown = dropped.groupBy("name_key").agg(F.count("*").alias("dropped_rows"), _births().alias("dropped_births"))
    short = unknown.select("name_key", F.explode(_one_deleted(F.col("name_key"))).alias("form"))
    known = dimension.select(F.col("name_key").alias("known"), "total_name_count", F.explode(_one_deleted(F.col("name_key"))).alias("form"))
    close = (short.join(known, "form").where(F.levenshtein("name_key", "known") == 1).select("name_key", "known", "total_name_count").distinct()
             .groupBy("name_key").agg(F.count("*").alias("close_names"), F.min(F.struct((-F.col("total_name_count")).alias("less"), "known")).alias("best")))
    return unknown.join(close, "name_key", "left").select("name_key", "dropped_rows", "dropped_births",
                                                         F.coalesce("close_names", F.lit(0).cast("long")).alias("close_names"), F.col("best.known").alias("suggested_name"))


def gender_by_name_and_year(people: DataFrame, national: DataFrame, years: int = 5) -> DataFrame:
    """The gender that `people` (``person_id``, ``first_name``, ``birth_year``) most likely have.

    Births of the name up to `years` years from the person's count; without any,
    those of all years do, and ``basis`` tells which.
    """
    yearly = (_given(national).where(F.col("gender").isin("F", "M")).groupBy("name_key", "report_year")
              .agg(*[F.coalesce(F.sum(F.when(F.col("gender") == g, F.col("name_count").cast("long"))), F.lit(0).cast("long")).alias(g) for g in "FM"]))
    sums = [F.sum("F").alias("F"), F.sum("M").alias("M")]
    near = (yearly.withColumn("birth_year", F.explode(F.sequence(F.col("report_year") - years, F.col("report_year") + years)))
            .groupBy("name_key", "birth_year").agg(F.struct(*sums).alias("near")))
    ever = yearly.groupBy("name_key").agg(F.struct(*sums).alias("ever"))
    found = (people.withColumn("name_key", F.lower(F.rtrim("first_name"))).join(near, ["name_key", "birth_year"], "left").join(ever, "name_key", "left")
             .withColumn("basis", F.when(F.col("near").isNotNull(), "near").when(F.col("ever").isNotNull(), "all").otherwise("none"))
             .withColumn("counts", F.coalesce("near", "ever")))
    female, male = (F.coalesce(F.col(f"counts.{g}"), F.lit(0).cast("long")) for g in "FM")
    return found.select("person_id", "first_name", "birth_year", female.alias("female"), male.alias("male"),
                        F.when(female > male, "F").when(male > female, "M").alias("gender"), "basis")
