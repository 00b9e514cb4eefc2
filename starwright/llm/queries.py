"""The corpus operators applied to whole tables with their production parameters.

Each function takes a session and the folder that holds the tables
(``<folder>/<table>.parquet``) and returns one row per input row (or per
search result), with digests in place of long texts so that results are small
to keep and easy to compare between runs.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.session import scratch_path

from .archives import read_records, write_archives
from .benchmark_overlap import find_overlap
from .components import stored
from .curriculum import schedule_documents
from .line_templates import drop_recurring_lines
from .merkle import folded_root, merkle_manifest, row_digest
from .near_copies import near_copies
from .neighbours import nearest_neighbours
from .personal_data import find_personal_data
from .quality import fit_rules, text_statistics
from .repeats import remove_repeats
from .resampling import resample
from .token_files import token_checksums, write_token_files


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies (three-word shingles, 85% in common) that each document belongs to."""
    return near_copies(_table(spark, folder, "documents"), shingle=3, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 13 words or more seen in an earlier one."""
    return remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in ten-word windows of benchmark items, and of which items."""
    found = find_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select("doc_id", "n_words", hit.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def tokenizer_json(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file; the folder defaults to the setting ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in the token files, read back from them."""
    manifest = write_token_files(_table(spark, folder, "documents"), tokenizer_json(),
                                 scratch_path(spark, "tokens"))
    return token_checksums(manifest).withColumnRenamed("crc32", "ids_crc32")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, weighted 5, 2, 1 in turn."""
    return schedule_documents(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("due")).alias("taken"))


def quality_scores(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """A quality score for every document, learnt from four fifths of the labels."""
    measured = stored(_table(spark, folder, "documents")
                      .select("doc_id", text_statistics("text").alias("statistics")), "statistics")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    labels = _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    rules = fit_rules(measured.join(labels.filter(~held_out), "doc_id"))
    return measured.select("doc_id", held_out.alias("held_out"), rules.score().alias("score")) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth embedding, among all others."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record as read back from the archives it was written to."""
    index = write_archives(_table(spark, folder, "pages"), scratch_path(spark, "archives"))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without lines of templates seen in ten documents or more."""
    return drop_recurring_lines(_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_like(spark: SparkSession, folder: str) -> DataFrame:
    """A draw of 5% of the documents of 20 words or more, by likeness to the benchmark's texts."""
    return resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Number and place of e-mail and network addresses, card and phone numbers and more in every document."""
    plain = ["email", "ip", "card", "phone"]

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return find_personal_data(_table(spark, folder, "documents")).select(
        "doc_id", *[F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in plain],
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(plain))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The Merkle proof of every document, tried on a copy in which every third text has lost its capitals."""
    altered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    text = F.when(altered, F.translate("text", string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.col("text"))
    copy = row_digest("doc_id", "source", "lang", "n_chars", text)
    manifest = merkle_manifest(_table(spark, folder, "documents"), carry={"copied_leaf": copy})
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    return manifest.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                           folded_root("copied_leaf", "proof").alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
