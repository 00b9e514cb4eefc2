"""Removal of lines that follow a template recurring across documents.

Lines are parsed as logs are, with a tree of fixed depth: the first level is the
number of words, the next ones are the leading words.  Words that hold digits,
or that few documents hold below their parent, are read as a variable there.

Within a leaf, the words of a line are ordered by how many documents hold them
at their place.  The fixed words of a template are in all its documents, so
they come before the values of its variable fields, however many documents
there are.  Therefore each set of the most common words of a line is tried as
its template.  So "Posted by Ann on 3 May" and "Posted by Bob on 9 June" follow
one template.  Lines whose template occurs in many documents are dropped.

All counts are grouped sums over documents, so no leaf, however common, is
gathered anywhere, and the outcome doesn't depend on the order of lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from .components import stored
from .words import SPACED, mix, split_words, text_slices

#: Leading words that lead to a leaf.
DEPTH = 3
#: Stands for a leading word that is a variable.
VARIABLE = 1
_WORD = "key long, line int, n_words int, word long"
#: Most bits in the set that words are looked up in before they are joined (8 MB).
MOST_BITS = 1 << 26


def drop_recurring_lines(docs: DataFrame, min_docs: int = 10, min_words: int = 4, min_fixed: float = 0.5,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop lines whose template occurs in at least ``min_docs`` documents.

    Lines of which less than ``min_fixed`` is fixed by the template stay.
    Lines with fewer than ``min_words`` words must be fixed as a whole.  A
    template that leaves out recurring words of a line also has to occur in
    half of the documents that hold its rarest word: else its words only
    happen to meet.  Returns one row per input row: ``doc_id``, ``n_lines``,
    ``n_dropped`` and ``kept_text`` (the other lines, as they were).

    A null text has no lines and stays null.  Rows that repeat an id and a
    text count as one document.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")) \
        .withColumn("key", F.xxhash64("doc_id", "text"))
    filed = stored(_filed(texts, min_docs).groupBy("key", "copies").agg(
        F.collect_list("line").alias("lines"), F.collect_list("leaf").alias("leaves")), "documents")
    # A document's lines stay in one row, so it can name each of its words once.
    judged = texts.select("key", "text").join(filed, "key")
    every = np.full(1, -1, np.int32).view(np.uint32)
    repeated = judged.filter("copies > 1").mapInArrow(lambda batches: _known_words(batches, every, 0, 0), _WORD)
    counts = judged.filter("copies = 1").mapInArrow(_word_counts, "word long, n long").unionByName(
        repeated.select("key", "word").distinct().select("word", F.lit(1).cast("long").alias("n")))
    recurring = stored(counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_docs), "words")
    known = _bits(recurring)
    fixed = judged.mapInArrow(lambda batches: _known_words(batches, known, min_words, min_fixed), _WORD) \
        .join(recurring, "word").groupBy("key", "line", "n_words").agg(
            F.array_sort(F.collect_set(F.struct((-F.col("n")).alias("order"), "word"))).alias("fixed"))
    least = F.when(F.col("n_words") < min_words, F.col("n_words")).otherwise(F.ceil(min_fixed * F.col("n_words")))
    parsed = stored(
        fixed.filter(F.size("fixed") >= least)
        .select("key", "line", F.explode(_templates("fixed.order", "fixed.word", least.cast("long"))).alias("one"))
        .select("key", "line", "one.*"), "parsed")
    templates = stored(_documents(parsed, "template").filter(F.col("n") >= min_docs), "templates")
    dropped = stored(parsed.join(templates, "template").filter("n >= needed").groupBy("key")
                     .agg(F.collect_set("line").alias("gone")), "dropped")

    # The list grows with the documents, and far beyond what its packed file
    # shows, so it must not be broadcast.
    return texts.join(dropped.hint("merge"), "key", "left").select(
        "doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("gone").isNull(), F.col("text"))
        .otherwise(_without(F.when(F.col("gone").isNotNull(), F.col("text")), "gone")).alias("kept_text"))


@F.arrow_udf(StringType())
def _without(texts: pa.Array, gone: pa.Array) -> pa.Array:
    """Each text without the lines of the given numbers."""
    kept = []
    for text, numbers in zip(texts, gone):
        numbers = set(numbers.as_py() or ())
        kept.append("\n".join(line for at, line in enumerate(text.as_py().split("\n")) if at not in numbers)
                    if numbers else text.as_py())
    return pa.array(kept, pa.string())


def _filed(texts: DataFrame, min_docs: int) -> DataFrame:
    """The leaf of each line, for leaves that at least ``min_docs`` documents reach: ``key``, ``line``, ``leaf``.

    ``copies`` is the number of rows that hold the document.
    """
    words = [f"word{place}" for place in range(DEPTH)]
    lines = texts.select("key", F.posexplode(_paths("text")).alias("line", "path")) \
        .select("key", "line", F.col("path")[0].alias("leaf"),
                *[F.col("path")[k + 1].alias(word) for k, word in enumerate(words)]).filter("leaf > 0")
    for place, word in enumerate(words):
        lines = stored(lines.withColumn("child", F.xxhash64("leaf", word)).drop(word), "nodes")
        common = stored(_documents(lines, "child").filter(F.col("n") >= min_docs)
                        .select(F.col("child").alias("common")), "common")
        lines = lines.join(common, F.col("child") == F.col("common"), "left").select(
            "key", "line", F.coalesce("common", F.xxhash64("leaf", F.lit(VARIABLE))).alias("leaf"), *words[place + 1:])
    lines = stored(lines.groupBy("key", "line", "leaf").agg(F.count("*").alias("copies")), "filed")
    busy = stored(_documents(lines, "leaf").filter(F.col("n") >= min_docs).select("leaf"), "leaves")
    return lines.join(busy, "leaf")


@F.arrow_udf(ArrayType(ArrayType(LongType())))
def _paths(texts: pa.Array) -> pa.Array:
    """For each line of a text its number of words and its leading words, hashed; 0 where it has no more."""
    kind = pa.list_(pa.list_(pa.int64()))
    return pa.concat_arrays([pa.array([], kind), *[_leading(part).cast(kind) for _, part in text_slices(texts)]])


def _leading(texts: pa.Array) -> pa.Array:
    words = split_words(texts, SPACED)
    breaks = np.append(0, np.cumsum(words.data == 10))
    digits = np.append(0, np.cumsum((words.data >= 48) & (words.data <= 57)))
    named = np.where(digits[words.end] > digits[words.start], VARIABLE, words.hash.view(np.int64))
    size = np.bincount(breaks[words.start], minlength=breaks[-1])
    first = np.cumsum(size) - size
    path = np.zeros((len(size), DEPTH + 1), np.int64)
    path[:, 0] = size
    for place in range(DEPTH):
        has = np.flatnonzero(size > place)
        path[has, place + 1] = named[first[has] + place]
    ends = np.append(0, np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64) + 1))
    # A null text becomes one empty line here; it has none once it is split.
    lines = pa.ListArray.from_arrays(pa.array(np.arange(len(size) + 1) * (DEPTH + 1), pa.int32()), pa.array(path.ravel()))
    return pa.ListArray.from_arrays(pa.array(breaks[ends], pa.int32()), lines)


def _words_in(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """For every word of every filed line: its document's key, its line, that line's length, and its own hash.

    The hash is that of the leaf, the place in the line and the word.
    """
    for batch in batches:
        lists, leaves = batch["lines"], batch["leaves"].flatten().to_numpy().view(np.uint64)
        numbers, cuts = lists.flatten().to_numpy(), np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
        for at, part in text_slices(batch["text"]):
            words = split_words(part, SPACED)
            breaks = np.append(0, np.cumsum(words.data == 10))
            text_of = words.text_of
            ends = np.append(0, np.cumsum(pc.binary_length(part).to_numpy().astype(np.int64) + 1))
            line = breaks[words.start]
            size = np.bincount(line, minlength=breaks[-1] + 1)
            leaf = np.zeros(len(size), np.uint64)
            own = slice(cuts[at], cuts[at + len(part)])
            leaf[np.repeat(breaks[ends[:-1]], np.diff(cuts[at:at + len(part) + 1])) + numbers[own]] = leaves[own]
            place = np.arange(len(line)) - (np.cumsum(size) - size)[line]
            filed = np.flatnonzero(leaf[line])
            named = mix(mix(leaf[line] + place.astype(np.uint64)) + words.hash)[filed].view(np.int64)
            text = text_of[filed]
            yield (batch["key"].to_numpy()[at + text], line[filed] - breaks[ends[text]], size[line[filed]], named)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of a slice each word occurs at its place."""
    for key, _, _, word in _words_in(batches):
        order = np.lexsort((key, word))
        key, word = key[order], word[order]
        new = np.append(True, (word[1:] != word[:-1]) | (key[1:] != key[:-1]))[:len(word)]
        found, n = np.unique(word[new], return_counts=True)
        yield pa.record_batch([pa.array(found), pa.array(n.astype(np.int64))], ["word", "n"])


def _bits(words: DataFrame) -> np.ndarray:
    """A set of bits with one set for every word, to pass over most others before they are joined.

    Its size follows the number of words up to a limit; beyond that it lets
    more words through to the join, which alone decides.
    """
    size = min(max(1 << (16 * words.count()).bit_length(), 1 << 10), MOST_BITS)
    spot = F.col("word").bitwiseAND(size - 1)
    cells = words.groupBy(F.shiftright(spot, 5).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(word & 31 AS INT))")).alias("bits")).toPandas()
    bits = np.zeros(size >> 5, np.uint32)
    bits[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.uint32)
    return bits


def _known_words(batches: Iterator[pa.RecordBatch], known: np.ndarray, min_words: int,
                 min_fixed: float) -> Iterator[pa.RecordBatch]:
    """The words that may be among the known ones, of lines that have enough of them for a template."""
    for key, line, size, word in _words_in(batches):
        spot = word & (len(known) * 32 - 1)
        at = np.flatnonzero((known[spot >> 5] >> (spot & 31).astype(np.uint32)) & np.uint32(1))
        key, line, size, word = key[at], line[at], size[at], word[at]
        # The words of a line follow each other.
        starts = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (line[1:] != line[:-1]))[:len(key)])
        found = np.diff(np.append(starts, len(key)))
        least = np.where(size < min_words, size, np.ceil(min_fixed * size))
        at = np.flatnonzero(np.repeat(found, found) >= least)
        yield pa.record_batch([pa.array(key[at]), pa.array(line[at].astype(np.int32)), pa.array(size[at].astype(np.int32)),
                               pa.array(word[at])], ["key", "line", "n_words", "word"])


@F.arrow_udf(ArrayType(StructType([StructField("template", LongType()), StructField("needed", LongType())])))
def _templates(order: pa.Array, words: pa.Array, least: pa.Array) -> pa.Array:
    """The sets of at least ``least`` most common words of each line, and in how many documents each has to occur.

    Words come with the negative number of their documents, in ascending order.
    """
    sizes = order.value_lengths().to_numpy().astype(np.int64)
    ends = np.cumsum(sizes)
    line = np.repeat(np.arange(len(sizes)), sizes)
    n = -order.flatten().to_numpy()
    total = np.append(np.uint64(0), np.cumsum(mix(words.flatten().to_numpy().view(np.uint64))))
    begin = (ends - sizes)[line]
    count = np.arange(1, len(n) + 1) - begin
    last = count == sizes[line]
    # Words that equally many documents hold enter together.
    whole = last | (np.append(n[1:], 0) != n)
    taken = np.flatnonzero(whole & (count >= least.to_numpy()[line]))
    template = mix(total[taken + 1] - total[begin[taken]]).view(np.int64)
    needed = np.where(last[taken], 0, (n[taken] + 1) // 2)
    cuts = np.searchsorted(line[taken], np.arange(len(sizes) + 1))
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(template, pa.int64()), pa.array(needed, pa.int64())], ["template", "needed"]))


def _documents(rows: DataFrame, *what: str) -> DataFrame:
    """In how many documents each value occurs."""
    return rows.groupBy(*what, "key").agg(F.lit(1).alias("one")).groupBy(*what).agg(F.count("*").alias("n"))
