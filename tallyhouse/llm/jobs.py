"""Corpus jobs over a folder of Parquet tables.

Each job is a function of (spark, data_dir), applies one operator of this
package to its whole table and returns a compact account of the result:
counts and digests instead of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import embeddings, licenses, manifest, mixing, packing, personal_data, quality, repeated_passages, secrets, simhash, toxicity, warc, whitening
from tallyhouse.llm.storage import shared_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without its 400-byte strings that occur elsewhere."""
    cut = repeated_passages.remove_repeated_passages(_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def archive_and_read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page as it comes back from WARC archives written for all pages."""
    folder = shared_folder(spark, "archives")
    warc.archive_pages(_table(spark, data_dir, "pages"), folder)
    return warc.read_archived_pages(spark, folder)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=4, radius=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def judge_documents_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and line counts of each document, and whether it is kept once bad lines are gone."""
    return quality.clean_lines(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def held_out() -> Column:
    """Whether a document's labels are kept for measuring and never learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    labels = _table(spark, data_dir, "labels").where(~held_out()).select("doc_id", "toxic")
    return toxicity.fit_toxicity(docs, labels)


def score_documents_for_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, by a model that has not seen a third of the labels."""
    docs = _table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity_model(spark, docs, data_dir)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def pack_token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of at most 1024 tokens."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), capacity=1024)
    return pieces.select("doc_id", "start", F.col("length").cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", F.col("offset").cast("long").alias("offset"))


def group_near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of each embedding among those of equal label with cosine 0.93 or more."""
    return embeddings.near_duplicate_vectors(_table(spark, data_dir, "embeddings"), cosine=0.93)


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document enter a mix with a target for each source."""
    mix = mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def locate_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets each document has, and where; the digest covers those of the fixed patterns."""
    docs = _table(spark, data_dir, "documents")
    found = secrets.find_secrets(docs, secrets.fit_tagger_on(docs)).select("doc_id", "secrets")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "tagged")), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def scan_license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents, with their places."""
    return licenses.find_licenses(_table(spark, data_dir, "documents"))


def locate_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data each document has, and where; the digest covers addresses, card numbers and phone numbers with a country code."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents")).select("doc_id", "personal_data")
    base = ("email", "ip", "card", "phone")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, base),
                        F.sha2(listed(F.filter("personal_data", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
                        listed(F.col("personal_data")).alias("spans"))


def prove_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each document in a hash tree over all, and whether the tree tells that a third of them lost their capitals."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = manifest.row_digest(*columns, F.col("text"))
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, manifest.row_digest(*columns, F.translate("text", upper, lower))).otherwise(leaf)
    proven = manifest.dataset_manifest(_table(spark, data_dir, "documents").select("doc_id", "lang", leaf.alias("leaf"), altered.alias("found")))
    return (proven.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("path")).alias("proof_sha256"),
                          manifest.folded(F.col("found"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding along the four directions in which all of them vary most, in units of their spread."""
    return whitening.whiten_embeddings(_table(spark, data_dir, "embeddings"))
