"""Mixing sources to target weights along a time-varying curriculum.

Training runs from time 0 to 1.  Each source has a weight that changes linearly
over that time; its integral is the source's share of all words.  A source's
cumulative demand up to a time is the integral so far.  Documents of a source
queue up in a fixed random order, over and over; inverting the demand gives
the time at which each copy's words are due.  Copies that are never due are
not taken.  Sorted by time, the copies are the training order.

Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import stored

#: Weights at the start and the end of training, dealt to the sources in turn:
#: on average 5, 2 and 1.
SCHEDULE = ((4.0, 6.0), (2.0, 2.0), (1.5, 0.5))
#: Documents of one source that are queued up together, about.
SLOT_ROWS = 10_000
WORD = r"[^\x20\x09-\x0D]+"


def schedule_documents(docs: DataFrame, schedule: Sequence[tuple[float, float]] = SCHEDULE,
                       max_repeats: int = 3, id_col: str = "doc_id", text_col: str = "text",
                       source_col: str = "source", carry: Sequence[str] = ()) -> DataFrame:
    """When each document's words are due in training.

    Sources, by code point and null last, take the pairs of ``schedule`` in
    turn.  Together they share as many words as all documents hold; a source
    gets at most ``max_repeats`` times its own words, and what is over goes to
    the others by weight.  Returns one row per input row: ``doc_id``,
    ``source``, ``size`` (words), ``source_size``, ``target`` (words the mix
    wants of the source), ``due`` (times in [0, 1], one per copy taken) and
    ``carried`` (a struct of the columns named in ``carry``).

    Null and empty texts have size 0; the mix may list them, as they add no
    words.  Repeated rows queue up as documents of their own.  A null id is an
    id like any other.
    """
    sized = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.struct(*[F.col(c) for c in carry] or [F.lit(None).alias("none")]).alias("carried"))
    slots = int(docs.count() // SLOT_ROWS) + 1
    sized = sized.withColumn("draw", F.xxhash64("doc_id", F.lit(2027))) \
        .withColumn("slot", F.pmod(F.col("draw"), F.lit(slots)).cast("int"))

    # Sums per source and slot: small, whatever the size of one source.
    sums = stored(sized.groupBy("source", "slot").agg(F.sum("size").alias("slot_size")), "slots")
    before = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    queue = sums.withColumn("ahead", F.coalesce(F.sum("slot_size").over(before), F.lit(0))) \
        .join(_targets(sums, schedule, max_repeats).withColumnRenamed("source", "named"),
              F.col("source").eqNullSafe(F.col("named"))).drop("named", "slot_size")
    queue = stored(queue.withColumnRenamed("source", "queued").withColumnRenamed("slot", "place"), "queue")

    within = Window.partitionBy("source", "slot").orderBy("draw", "doc_id", "size") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("ahead") + F.sum("size").over(within) - F.col("size") / 2
    placed = sized.join(queue, F.col("source").eqNullSafe(F.col("queued")) & (F.col("slot") == F.col("place"))) \
        .withColumn("middle", middle)
    copies = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)),
                         lambda k: (F.col("middle") + k * F.col("source_size")) / F.col("target"))
    due = F.transform(F.filter(copies, lambda share: share < 1), lambda share: _time_of(share))
    return placed.select("doc_id", "source", "size", "source_size", "target",
                         F.when(F.col("target") > 0, due).otherwise(F.array().cast("array<double>")).alias("due"),
                         "carried")


def training_order(scheduled: DataFrame) -> DataFrame:
    """One row per copy taken, sorted by the time it is due: ``due`` and the carried columns."""
    return scheduled.select(F.explode("due").alias("due"), "carried") \
        .repartitionByRange("due").sortWithinPartitions("due").select("due", "carried.*")


def _targets(sums: DataFrame, schedule: Sequence[tuple[float, float]], max_repeats: int) -> DataFrame:
    """Words wanted of each source, and how its weight tilts over time.

    Sources that would exceed their limit are those with the least limit for
    their weight.  With the first k of them held to their limits, the others
    share the rest at one level per weight; the highest such level over all k
    is the one at which nobody exceeds a limit and all words are shared.
    """
    # One row per source.
    sources = sums.groupBy("source").agg(F.sum("slot_size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    pairs = F.array(*[F.struct(F.lit(float(a)).alias("first"), F.lit(float(b)).alias("last"))
                      for a, b in schedule])
    weighted = sources.withColumn("pair", F.get(pairs, F.pmod(turn, F.lit(len(schedule))))) \
        .withColumn("weight", (F.col("pair.first") + F.col("pair.last")) / 2) \
        .withColumn("tilt", (F.col("pair.last") - F.col("pair.first")) / (2 * F.col("weight"))) \
        .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    held = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everyone = Window.partitionBy()
    levels = weighted.withColumn("level", (F.sum("source_size").over(everyone) - held) / open_weight)
    return levels.withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(everyone))) \
        .select("source", "source_size", "target", "tilt")


def _time_of(share: Column) -> Column:
    """The time by which a source has been asked for this share of its target.

    A weight that goes linearly from 1 - tilt to 1 + tilt integrates to
    (1 - tilt) t + tilt t**2.
    """
    flat = 1 - F.col("tilt")
    return 2 * share / (flat + F.sqrt(flat * flat + 4 * F.col("tilt") * share))
