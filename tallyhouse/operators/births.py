"""Birth aggregates computed from counts, without expanding them.

Birth n of a source year is stamped ``floor(51 n / 10)`` minutes after the
year start, so the stamps of a count row are known in closed form: the
first is n = 1, the last n = min(c, cap), and the births before any instant
are a floor/ceiling expression.  These aggregates read the count facts
only, so their cost follows the fact size, not the (much larger) detail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.timeline import birth_stamp, births_before, minutes_between, new_year
from tallyhouse.operators.expand import capped_count
from tallyhouse.schemas import DETAIL_FIRST_YEAR, DETAIL_LAST_YEAR, EXPANSION_CAP


def positive_counts(fact: DataFrame, first_year: int = DETAIL_FIRST_YEAR, last_year: int = DETAIL_LAST_YEAR,
                    cap: int = EXPANSION_CAP) -> DataFrame:
    """Fact rows of the range with count >= 1 and their capped birth count ``births``."""
    return (fact.where(F.col("report_year").between(first_year, last_year) & (F.col("name_count") >= 1))
            .withColumn("births", capped_count("name_count", cap)))


def births_by_year_region_gender(fact: DataFrame, first_year: int = DETAIL_FIRST_YEAR,
                                 last_year: int = DETAIL_LAST_YEAR, cap: int = EXPANSION_CAP) -> DataFrame:
    """Births and first/last synthetic stamp per source year, region and gender."""
    rows = positive_counts(fact, first_year, last_year, cap)
    grouped = rows.groupBy(
        F.col("report_year"),
        F.upper("region_code").alias("region_code"),
        F.upper("gender").alias("gender"),
    ).agg(F.sum("births").alias("births"), F.max("births").alias("_most"))
    return grouped.select(
        "report_year", "region_code", "gender", "births",
        birth_stamp("report_year", F.lit(1)).alias("first_birth_ts"),
        birth_stamp("report_year", F.col("_most")).alias("last_birth_ts"),
    )


def year_spillover(fact: DataFrame, first_year: int = DETAIL_FIRST_YEAR, last_year: int = DETAIL_LAST_YEAR,
                   cap: int = EXPANSION_CAP) -> DataFrame:
    """Count rows whose synthetic stamps run past the end of their source year.

    ``spilled`` is the number of stamps on or after 1 January of the next year.
    """
    rows = positive_counts(fact, first_year, last_year, cap)
    year_minutes = minutes_between(new_year("report_year"), new_year(F.col("report_year") + 1))
    in_year = births_before(year_minutes)
    return (rows.withColumn("spilled", F.col("births") - F.least(F.col("births"), in_year))
            .where(F.col("spilled") > 0)
            .select("report_year", F.upper("region_code").alias("region_code"), "name_key", F.upper("gender").alias("gender"),
                    "name_count", "spilled"))


def births_per_month_from_counts(fact: DataFrame, first_year: int = DETAIL_FIRST_YEAR,
                                 last_year: int = DETAIL_LAST_YEAR, cap: int = EXPANSION_CAP) -> DataFrame:
    """Births per calendar month of the stamp and gender, from the counts.

    Each count row is cut into the calendar months its stamps span (a few
    for ordinary counts), and the births of each month are the births
    before the month's end minus those before its start.
    """
    rows = positive_counts(fact, first_year, last_year, cap)
    last_ts = birth_stamp("report_year", F.col("births"))
    months_spanned = ((F.year(last_ts) - F.col("report_year")) * 12 + F.month(last_ts) - 1).cast("int")
    per_month = rows.select(
        "report_year", F.upper("gender").alias("gender"), "births",
        F.explode(F.sequence(F.lit(0), months_spanned)).alias("k"),
    )
    m_start = F.add_months(F.make_date(F.col("report_year"), F.lit(1), F.lit(1)), F.col("k"))
    m_end = F.add_months(m_start, 1)
    mins_lo = minutes_between(new_year("report_year"), m_start)
    mins_hi = minutes_between(new_year("report_year"), m_end)
    births = (F.least(F.col("births"), births_before(mins_hi))
              - F.least(F.col("births"), births_before(mins_lo)))
    return (per_month.select(F.year(m_start).alias("birth_year"), F.month(m_start).alias("month"),
                             "gender", births.alias("births"))
            .groupBy("birth_year", "month", "gender").agg(F.sum("births").alias("births"))
            .where(F.col("births") > 0))
