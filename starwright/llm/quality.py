"""A quality classifier made of few readable rules.

Shallow trees are grown on text statistics of a bounded sample of labelled
documents.  Every path from a root is a rule: a conjunction of bounds.  A
logistic regression with an L1 penalty weighs the rules and drops most of
them.  What remains compiles into one Spark column expression over the
statistics, so scoring a corpus needs no model object.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from .components import stored
from .words import SPACED_FOLDED, split_words, text_slices

#: Labelled documents that a model is fitted on, at most.
SAMPLE_ROWS = 20_000
TREES, DEPTH, PENALTY = 12, 3, 0.002

STATISTICS = ("words", "word_length", "distinct_words", "repeated_words", "capitals", "digits",
              "marks", "inner_marks", "non_ascii", "line_words")


def _class(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, np.int64)
    for a, b in ranges:
        table[a:b + 1] = 1
    return table


_CAPITAL, _DIGIT, _NON_ASCII = _class((65, 90)), _class((48, 57)), _class((128, 255))
_MARK = _class((33, 47), (58, 64), (91, 96), (123, 126))
_INNER = _MARK - _class((44, 44), (46, 46), (39, 39), (45, 45))
_LINE = _class((10, 10))


_STRUCT = pa.struct([(name, pa.float64()) for name in STATISTICS])


@F.arrow_udf(StructType([StructField(name, DoubleType()) for name in STATISTICS]))
def text_statistics(texts: pa.Array) -> pa.Array:
    """Statistics of whole texts; all 0 for nulls and texts without words.

    ``distinct_words`` and ``repeated_words`` (equal to the word before) are
    shares of the words, the character classes are shares of the bytes in words.
    """
    return pa.concat_arrays([pa.array([], _STRUCT), *[_statistics(part) for _, part in text_slices(texts)]])


def _statistics(texts: pa.Array) -> pa.Array:
    words = split_words(texts, SPACED_FOLDED)
    n, own = words.counts, words.text_of
    per_text = lambda values: np.bincount(own, weights=values, minlength=len(n))
    length = words.end - words.start
    size, count = np.maximum(per_text(length), 1), np.maximum(n, 1)

    def share(table: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(table[words.data]))
        return per_text(total[words.end] - total[words.start]) / size

    order = np.lexsort((words.hash, own))
    ordered, owner = words.hash[order], own[order]
    fresh = np.ones(len(ordered), bool)
    fresh[1:] = (ordered[1:] != ordered[:-1]) | (owner[1:] != owner[:-1])
    again = np.zeros(len(own), bool)
    again[1:] = (words.hash[1:] == words.hash[:-1]) & (own[1:] == own[:-1])
    lines = np.append(0, np.cumsum(_LINE[words.data]))
    begin = np.minimum(words.first[:-1], max(len(own) - 1, 0))
    finish = np.maximum(words.first[1:] - 1, 0)
    breaks = (lines[words.start[finish]] - lines[words.start[begin]]) * (n > 0) if len(own) else np.zeros(len(n))
    columns = [n, size * (n > 0) / count, np.bincount(owner[fresh], minlength=len(n)) / count,
               per_text(again) / count, share(_CAPITAL), share(_DIGIT), share(_MARK), share(_INNER),
               share(_NON_ASCII), n / (breaks + 1)]
    return pa.StructArray.from_arrays([pa.array(c.astype(np.float64)) for c in columns], fields=list(_STRUCT))


@dataclass(frozen=True)
class Rule:
    """A conjunction of bounds: ``(statistic, is an upper bound, value)``."""

    bounds: tuple[tuple[str, bool, float], ...]

    def column(self, statistics: str) -> Column:
        met = F.lit(True)
        for name, upper, value in self.bounds:
            at = F.col(f"{statistics}.{name}")
            met = met & (at <= value if upper else at > value)
        return met


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; the score is the logistic function of their sum."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self, statistics: str = "statistics") -> Column:
        """The score in [0, 1] as an expression over a struct column of statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(rule.column(statistics), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _paths(tree: str) -> Iterator[Rule]:
    """Every path from the root of a tree in Spark's printed form."""
    path: list[tuple[str, bool, float]] = []
    for line in tree.splitlines():
        if step := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            indent, feature, sign, value = step.groups()
            del path[len(indent) - 2:]  # the first split stands at two blanks
            path.append((STATISTICS[int(feature)], sign == "<=", float(value)))
            yield Rule(tuple(path))


def fit_rules(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> RuleEnsemble:
    """Fit a rule ensemble to rows of ``statistics`` and ``label`` (1 good, 0 bad).

    At most ``sample_rows`` rows are used, chosen by a hash of their values.
    Rows with a null label are left out.  With labels of one kind only, or
    none, the score is constant: that label, or one half.
    """
    sample = labelled.filter("label IN (0, 1)") \
        .select("statistics", F.col("label").cast("double").alias("label")) \
        .orderBy(F.xxhash64("statistics", "label")).limit(sample_rows)
    sample = stored(sample.coalesce(1), "labelled")
    kinds = [row.label for row in sample.select("label").distinct().collect()]
    if len(kinds) < 2:
        return RuleEnsemble({0.0: -10.0, 1.0: 10.0}.get(kinds[0], 0.0) if kinds else 0.0, ())
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features") \
        .transform(sample.select("label", "statistics.*"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=11, featureSubsetStrategy="0.5",
                                    maxBins=64).fit(vectors)
    rules = list(dict.fromkeys(rule for tree in forest.trees for rule in _paths(tree.toDebugString)))
    met = sample.select("label", *[rule.column("statistics").cast("double").alias(f"r{k}")
                                   for k, rule in enumerate(rules)])
    met = VectorAssembler(inputCols=[f"r{k}" for k in range(len(rules))], outputCol="features").transform(met)
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=60).fit(met)
    weights = lasso.coefficients.toArray()
    return RuleEnsemble(float(lasso.intercept),
                        tuple((rules[k], float(weights[k])) for k in np.flatnonzero(weights)))
