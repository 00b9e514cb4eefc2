"""The stages of the corpus pipeline on a small table with odd rows."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline as P

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_stages(spark, tmp_path):
    first = spark.read.parquet(f"{SMALL}/documents.parquet")
    labels = spark.read.parquet(f"{SMALL}/labels.parquet")
    # Made-up rows: a null everywhere, a repeated row, an empty text.
    odd = spark.createDataFrame([(None, None, None, None, None), (10**6, "", "en", None, 0)], first.schema)
    docs = first.unionByName(odd).unionByName(first.limit(5))
    counts = []
    for k, (name, stage) in enumerate(P.STAGES):
        stage(spark, docs, SMALL).write.parquet(str(tmp_path / str(k)))
        after = spark.read.parquet(str(tmp_path / str(k)))
        if k < len(P.STAGES) - 1:
            assert after.columns == first.columns
        if k == 0:
            good = labels.filter("quality = 1").join(first, "doc_id")
            assert after.join(good, "doc_id", "left_semi").count() > 0.98 * good.count()
            assert after.join(labels.filter("quality = 0"), "doc_id").count() < 0.1 * labels.filter("quality = 0").count()
        if k == 1:
            assert after.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL").count() == 0
        if k == 4:
            mixed = [i for file in sorted((tmp_path / "3").glob("part-*"))
                     for i in pq.ParquetFile(file).read(["doc_id"])["doc_id"].to_pylist()]
            assert [r.doc_id for r in after.orderBy("start").collect()] == mixed != sorted(mixed)
        counts.append(after.count())
        docs = after if k < len(P.STAGES) - 1 else docs
    assert counts[0] > counts[1] > counts[2] > 0 and counts[4] == counts[3]


def test_rows_without_an_id_of_their_own(spark, tmp_path):
    item = spark.read.parquet(f"{SMALL}/benchmark.parquet").filter("size(split(text, ' ')) > 12").first().text
    clean = [" ".join(f"{name}{k}" for k in range(30)) for name in "abcd"]
    # Made-up rows: missing and shared ids, copies among them, and two texts with a benchmark item.
    rows = [(None, clean[0]), (None, clean[0]), (None, clean[1]), (5, clean[1]), (7, clean[2]), (7, clean[3]),
            (None, f"x {item}"), (7, f"y {item} z"), (9, ""), (9, ""), (None, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "all"))
    docs = spark.read.parquet(str(tmp_path / "all"))
    left = P.remove_benchmark(spark, docs, SMALL).collect()
    assert sorted(map(tuple, left), key=str) == sorted(rows[:6] + rows[8:], key=str)
    spark.createDataFrame(left, docs.schema).write.parquet(str(tmp_path / "left"))
    once = P.keep_one_of_each(spark, spark.read.parquet(str(tmp_path / "left")), SMALL).collect()
    assert sorted(map(tuple, once), key=str) == sorted([rows[0], *rows[3:6], rows[8], rows[10]], key=str)


def test_extra_columns_stay(spark, tmp_path):
    first = spark.read.parquet(f"{SMALL}/documents.parquet")
    extra = ["statistics", "row_key", "due", "Whole_Row", "label", "carried"]
    docs = first.select("*", *[F.concat(F.lit(name), F.col("doc_id")).alias(name) for name in extra])
    for k, (_, stage) in enumerate(P.STAGES[:-1]):
        docs.write.parquet(str(tmp_path / str(k)))
        docs = stage(spark, spark.read.parquet(str(tmp_path / str(k))), SMALL)
    same = [F.col(name) == F.concat(F.lit(name), F.col("doc_id")) for name in extra]
    assert docs.columns == [*first.columns, *extra]
    assert docs.count() == docs.filter(F.forall(F.array(*same), lambda x: x)).count() > 0


def test_run(spark):
    out = P.run(spark, SMALL)
    last = out.orderBy(F.desc("start")).first()
    assert last.start + last.n_tokens == out.agg(F.sum("n_tokens")).first()[0]
