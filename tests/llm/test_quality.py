"""The rule ensemble: held-out accuracy, statistics against plain Python, odd inputs."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from starwright.llm.quality import fit_rules, text_statistics
from starwright.llm.queries import quality_scores

from .odd_texts import made_up_texts

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_statistics(spark):
    rows = made_up_texts(seed=6) + [(5000, "AB c9, c9,\n\nx")]
    got = {r.doc_id: r.s for r in spark.createDataFrame(rows, "doc_id long, text string")
           .select("doc_id", text_statistics("text").alias("s")).collect()}
    for i, text in rows:
        words = (text or "").lower().split()
        assert got[i].words == len(words)
        assert got[i].distinct_words == pytest.approx(len(set(words)) / max(1, len(words)))
    s = got[5000]
    assert (s.word_length, s.repeated_words, s.capitals, s.digits, s.marks, s.line_words) == \
        pytest.approx((9 / 4, 1 / 4, 2 / 9, 2 / 9, 2 / 9, 4 / 3))


def test_held_out_accuracy(spark):
    labels = spark.read.parquet(f"{SMALL}/labels.parquet")
    rows = quality_scores(spark, SMALL).join(labels, "doc_id").filter("held_out").collect()
    right = sum(r.predicted == r.quality for r in rows) / len(rows)
    assert len(rows) > 50 and right > 0.95
    bad = [r.score for r in rows if r.quality == 0]
    good = [r.score for r in rows if r.quality == 1]
    assert sum(b < g for b in bad for g in good) / (len(bad) * len(good)) > 0.97


def test_labels_of_one_kind_or_none(spark):
    docs = spark.createDataFrame([("a b",), (None,), ("",)], "text string") \
        .select(text_statistics("text").alias("statistics"))
    for label, score in ((F.lit(1), 1.0), (F.lit(0), 0.0), (F.lit(None).cast("int"), 0.5)):
        rules = fit_rules(docs.withColumn("label", label))
        assert [r[0] for r in docs.select(rules.score()).collect()] == pytest.approx([score] * 3, abs=1e-3)


def test_compiled_rules_equal_rules_applied_one_by_one(spark):
    labels = spark.read.parquet(f"{SMALL}/labels.parquet").selectExpr("doc_id", "quality AS label")
    odd = spark.createDataFrame([(None, None), (10**7, ""), (10**7 + 1, "x " * 50_000)], "doc_id long, text string")
    docs = spark.read.parquet(f"{SMALL}/documents.parquet").select("doc_id", "text").unionByName(odd)
    measured = docs.select("doc_id", text_statistics("text").alias("statistics"))
    model = fit_rules(measured.join(labels, "doc_id"))
    rows = measured.select("statistics", model.score().alias("score")).collect()

    def plain(values, rules):
        total = model.intercept
        for rule, weight in rules:
            if all(values[name] <= bound if upper else values[name] > bound for name, upper, bound in rule.bounds):
                total += weight
        return 1 / (1 + math.exp(-total))

    assert len(model.rules) > 3
    assert all(abs(r.score - plain(r.statistics, model.rules)) < 1e-9 for r in rows)
    # Every rule counts: without it, some score is another.
    for k in range(len(model.rules)):
        others = model.rules[:k] + model.rules[k + 1:]
        assert any(abs(r.score - plain(r.statistics, others)) > 1e-9 for r in rows)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "text string").select(text_statistics("text").alias("statistics"))
    rules = fit_rules(docs.withColumn("label", F.lit(1)))
    assert docs.select(rules.score()).count() == 0
