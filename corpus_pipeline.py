"""From raw documents to token files: the corpus operators as stages of one job.

Each stage takes (spark, docs, sf_dir) and returns what the next one works on:
whole documents, except for the last, which returns the token files' contents
by document.  ``sf_dir`` holds the tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.benchmark_overlap import find_overlap
from starwright.llm.components import stored
from starwright.llm.curriculum import schedule_documents, training_order
from starwright.llm.near_copies import near_copies
from starwright.llm.quality import SAMPLE_ROWS, fit_rules, text_statistics
from starwright.llm.queries import tokenizer_json
from starwright.llm.token_files import token_checksums, write_token_files
from starwright.session import scratch_path

#: Documents that score less are rejected.
LEAST_QUALITY = 0.3


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that the quality rules score below ``LEAST_QUALITY``.

    The rules are learnt from at most ``SAMPLE_ROWS`` labelled documents, chosen by a hash of their ids.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    chosen = stored(labels.filter("label IN (0, 1)").join(docs.select("doc_id"), "doc_id", "left_semi")
                    .orderBy(F.xxhash64("doc_id"), "label").limit(SAMPLE_ROWS), "chosen")
    rules = fit_rules(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                      .select("label", text_statistics("text").alias("statistics")))
    statistics = free_name(docs, "statistics")
    return docs.withColumn(statistics, text_statistics("text")) \
        .filter(rules.score(statistics) >= LEAST_QUALITY).drop(statistics)


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key for each row by its place in the files that they are read from, and the key's name.

    Ids may be missing or shared, and then say nothing about a single row.
    """
    key = free_name(docs, "row_key")
    return docs.withColumn(key, F.xxhash64("_metadata.file_path", "_metadata.row_index")), key


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Documents without an id stay only where their group has none with one.
    Texts without words are copies only if they share an id.
    """
    rows, key = with_row_key(docs)
    copies = near_copies(rows, id_col=key).withColumnRenamed("doc_id", "row_key")
    named = rows.select(F.col(key).alias("row_key"), "doc_id", F.xxhash64("text").alias("text_key"))
    group = F.when((F.col("n_shingles") == 0) & F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text_key")) \
        .otherwise(F.col("component_id"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "row_key"))
    kept = named.join(copies, "row_key").groupBy(group.alias("group")).agg(first.alias("first")) \
        .select(F.col("first.row_key").alias(key))
    return rows.join(stored(kept, "kept"), key, "left_semi").select(*docs.columns)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or a whole shorter one."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    rows, key = with_row_key(docs)
    hit = find_overlap(rows, benchmark, id_col=key).filter(F.size("hits") > 0).select(F.col("doc_id").alias(key))
    return rows.join(stored(hit, "overlap"), key, "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for, in training order."""
    whole = free_name(docs, "whole_row")
    rows = docs.withColumn(whole, F.struct(*docs.columns))
    return training_order(schedule_documents(rows, carry=[whole])).select(f"{whole}.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each document's place, length and checksum in them.

    Documents keep the order of ``docs``, which is read from files: that of training.
    """
    return token_checksums(write_token_files(docs, tokenizer_json(), scratch_path(spark, "tokens"),
                                             order_by=["_metadata.file_name", "_metadata.row_index"]))


STAGES = [
    ("quality classifier", keep_good),
    ("near-copy removal", keep_one_of_each),
    ("benchmark decontamination", remove_benchmark),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents below ``sf_dir``, each to what the one before has written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return STAGES[-1][1](spark, docs, sf_dir)
