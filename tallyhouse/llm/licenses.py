"""License notices in texts, found by MinHash bands and verified by shared shingles."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Public license notices as projects print them.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
#: Full texts and file headers, named by license and, after a space, wording.
TEXTS = Path(__file__).with_name("license_texts")
LEADS = ("licensed under", "released under", "distributed under", "available under", "published under", "provided under",
         "covered by", "governed by", "subject to", "under the terms of")
#: What short notices call a license.
NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "the Apache-2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License", "a BSD-style license", "the New BSD License", "the Modified BSD License"],
    "MPL-2.0": ["the Mozilla Public License, v. 2.0", "the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "the MPL 2.0"],
    "CC0-1.0": ["CC0 1.0 Universal", "the CC0 1.0 license", "Creative Commons Zero v1.0 Universal"],
} | {
    f"{short}-{version}": [f"the {name} {v}" for v in (f"version {version.removesuffix('.0')}", f"v{version.removesuffix('.0')}", version)
                           for name in (f"GNU {long} General Public License".replace("  ", " "), f"GNU {short}")] + [f"the {short} version {version.removesuffix('.0')}"]
    for short, long, version in (("GPL", "", "2.0"), ("GPL", "", "3.0"), ("LGPL", "Lesser", "2.1"), ("LGPL", "Lesser", "3.0"), ("AGPL", "Affero", "3.0"))
} | {
    f"CC-{short}-{version}": [f"{a}Creative Commons {long} {version}{kind} License" for a in ("a ", "the ") for kind in ("", " International", " Unported")]
    + [f"CC {short} {version}", f"CC-{short}-{version} license"]
    for version in ("3.0", "4.0")
    for short, long in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
                        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
}
SHINGLE = 5
#: Bands of one row each: a window that shares 0.8 of a notice misses all of them once in 390,000 times.
BANDS = 8


def known_notices() -> list[tuple[str, str]]:
    """Licenses with their full texts, file headers and short notices, a pair for each wording."""
    texts = [(path.stem.split()[0], path.read_text("utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
    short = [(license, f"{lead} {name}") for license, names in NAMES.items() for name in names for lead in LEADS]
    return [*NOTICES.items(), *texts, *short]


def _shingles(text: Column) -> Column:
    """Hashes of all five-word sequences, without case and punctuation."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.transform(F.array(words), lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - SHINGLE + 1, F.lit(0))),
        lambda word, k: F.xxhash64(word, *[F.get(w, k + j) for j in range(1, SHINGLE)])))[0]


def _explains_better(other: Column, window: Column) -> Column:
    """Whether most of what a window shares with its notice also belongs to another notice that shares more."""
    n, n_other = F.size(window["shared"]), F.size(other["shared"])
    again = (other["license"] == window["license"]) & (F.struct(other["start"], -other["containment"]) < F.struct(window["start"], -window["containment"]))
    return ((other["start"] < window["end"]) & (window["start"] < other["end"]) & ((n_other > n) | ((n_other == n) & again))
            & (2 * F.size(F.array_intersect(window["shared"], other["shared"])) > n))


def find_licenses(docs: DataFrame, notices: Mapping[str, str] | Iterable[tuple[str, str]] | None = None, containment: float = 0.8) -> DataFrame:
    """Windows of each ``text`` that hold at least `containment` of a notice's five-word shingles.

    `notices` are texts by license, or pairs of license and text where one has
    several wordings; `known_notices` if not given.  Every window as long as
    the notice counts, at any word.  Its smallest shingle under a band's hash
    can only be the notice's if the text has that shingle, so these few
    shingles lead to the windows to verify.  Notices need five words; null and
    shorter texts have none.

    Licenses quote and resemble each other.  Where windows share the same words
    with several notices, the notice that shares most of them counts, and
    different licenses that share equally many all do.

    Returns ``doc_id``, ``license``, ``start`` (words before the window) and
    ``containment``, a row for each notice in a text.
    """
    spark = docs.sparkSession
    pairs = known_notices() if notices is None else list(notices.items() if isinstance(notices, Mapping) else notices)
    templates = (spark.createDataFrame(pairs, "license string, notice string")
                 .select("license", _shingles(F.col("notice")).alias("wanted")).where("size(wanted) > 0"))
    bands = F.array(*[F.array_min(F.transform("wanted", lambda h, k: F.struct(F.xxhash64(h, F.lit(band)).alias("order"), h.alias("h"), k.alias("at"))))
                      for band in range(BANDS)])
    places = F.explode(F.array_distinct(F.transform(bands, lambda band: F.struct(band["h"], band["at"])))).alias("band")
    # At most a row for each band and notice: as small as the given list.
    keys = templates.select("license", "wanted", places).select("license", "wanted", "band.h", "band.at").collect()
    keys_table = spark.createDataFrame([tuple(k) for k in keys], "license string, wanted array<long>, h long, at int")
    known = list({k.h for k in keys})
    text = F.col("text").cast("string")
    hits = (docs.select(F.col("doc_id"), F.xxhash64(text).alias("text_id"), _shingles(text).alias("shingles"))
            .withColumn("hits", F.filter(F.transform("shingles", lambda h, k: F.struct(h.alias("h"), k.alias("place"))), lambda x: x["h"].isin(known)))
            .where("size(hits) > 0").select("doc_id", "text_id", "shingles", F.explode("hits").alias("hit")))
    start = F.greatest(F.col("hit.place") - F.col("at"), F.lit(0))
    found = (hits.join(F.broadcast(keys_table), F.col("hit.h") == F.col("h")).withColumn("start", start)
             .withColumn("shared", F.array_intersect("wanted", F.slice("shingles", F.col("start") + 1, F.size("wanted"))))
             .withColumn("containment", F.size("shared") / F.size(F.array_distinct("wanted"))).where(F.col("containment") >= containment)
             .select("doc_id", "text_id", "license", "start", (F.col("start") + F.size("wanted") + SHINGLE - 1).alias("end"), "shared", "containment"))
    # Only windows that overlap, directly or by others between them, are compared.
    ordered = Window.partitionBy("doc_id", "text_id").orderBy("start", "end")
    apart = F.col("start") >= F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    stretches = (found.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
                 .withColumn("stretch", F.sum("apart").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
                 .groupBy("doc_id", "text_id", "stretch").agg(F.collect_set(F.struct("license", "start", "end", "shared", "containment")).alias("windows")))
    best = F.filter("windows", lambda window: ~F.exists("windows", lambda other: _explains_better(other, window)))
    return (stretches.select("doc_id", F.explode(best).alias("window"))
            .select("doc_id", "window.license", "window.start", "window.containment").distinct())
