"""Sales prices on two time axes: when they were valid, and when they were recorded.

A change that is recorded late alters what is known about the past.  Reports
made before it relied on another price, and this history keeps both: for any
two moments it answers what was believed at one about the other.

Each product's prices are read from the latest to the earliest in one sorted
pass.  The pass remembers only those later prices that can still end an
earlier one, that is, those recorded before all prices between.  So its memory
doesn't grow with the number of changes of a product.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import Source, ts_literal

UTC = dt.timezone.utc
#: Stored prices are valid and recorded from the first moment; open spans end at the last.
FIRST, LAST = dt.datetime(2013, 1, 1, tzinfo=UTC), dt.datetime(2040, 1, 1, tzinfo=UTC)
#: Changes dated from here on are left out.
CHANGES_UNTIL = dt.datetime(2039, 1, 1, tzinfo=UTC)
_LAST = int(LAST.timestamp()) * 1_000_000
_SPANS = "product_id string, price decimal(7,2), valid_from long, valid_until long, recorded_from long, recorded_until long"


def price_beliefs(source: Source, changes: DataFrame) -> DataFrame:
    """What was believed about each sales product's price, and when.

    ``changes`` are valid changes (``entity``, ``member_id``, ``attribute``,
    ``value``, ``changed_at``, ``change_id``) with the time ``recorded_at`` at
    which each became known.  A price is believed valid until the next later
    one known by then.  Of prices for the same moment, the one with the highest
    ``change_id`` known by then counts.

    Returns one row per price and span of recording time in which its end was
    believed to be the same: ``product_id``, ``price``, ``valid_from``,
    ``valid_until``, ``recorded_from`` and ``recorded_until``.  Starts are
    included, ends aren't.  For any two moments from 2013 to 2039, one row per
    product covers both.
    """
    stored = source.products.select(
        F.col("productid").alias("product_id"), F.col("productprice").cast("decimal(7,2)").alias("price"),
        F.unix_micros(ts_literal(FIRST)).alias("valid_from"), F.unix_micros(ts_literal(FIRST)).alias("recorded_from"),
        F.lit(None).cast("long").alias("change_id"))
    changed = changes.filter((F.col("entity") == "product") & (F.col("attribute") == "productprice")
                             & (F.col("changed_at") > ts_literal(FIRST))
                             & (F.col("changed_at") < ts_literal(CHANGES_UNTIL))).select(
        F.col("member_id").alias("product_id"), F.col("value").cast("decimal(7,2)").alias("price"),
        F.unix_micros("changed_at").alias("valid_from"), F.unix_micros("recorded_at").alias("recorded_from"),
        "change_id")
    spans = stored.unionByName(changed).repartition("product_id") \
        .sortWithinPartitions("product_id", F.desc("valid_from"), F.desc("change_id")).mapInArrow(_spans, _SPANS)
    return spans.select("product_id", "price", *[
        F.timestamp_micros(c).alias(c) for c in ("valid_from", "valid_until", "recorded_from", "recorded_until")])


def believed_at(beliefs: DataFrame, known: dt.datetime, about: dt.datetime) -> DataFrame:
    """The price of each product at the moment ``about``, as believed at the moment ``known``."""
    known, about = ts_literal(known), ts_literal(about)
    return beliefs.filter((F.col("recorded_from") <= known) & (known < F.col("recorded_until"))
                          & (F.col("valid_from") <= about) & (about < F.col("valid_until"))) \
        .select("product_id", "price")


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The spans of prices that come by product, from the latest moment to the earliest."""
    product = moment = None
    replaced = _LAST  # when the first price already read for this moment was recorded
    later: list[tuple[int, int]] = []  # later moments and when they became known, the nearest last
    for batch in batches:
        rows, until, begins, stops = [], [], [], []
        columns = (batch[c].to_pylist() for c in ("product_id", "valid_from", "recorded_from"))
        for row, (own, start, recorded) in enumerate(zip(*columns)):
            if own != product:
                product, moment, replaced, later = own, start, _LAST, []
            elif start != moment:
                while later and later[-1][1] >= replaced:
                    later.pop()
                later.append((moment, replaced))
                moment, replaced = start, _LAST
            stop = replaced
            # Before any later price was known, the end was open.
            for end, known in (*reversed(later), (_LAST, recorded)):
                begin = max(known, recorded)
                if begin < stop:
                    rows.append(row)
                    until.append(end)
                    begins.append(begin)
                    stops.append(stop)
                    stop = begin
                if known <= recorded:
                    break
            replaced = min(replaced, recorded)
        taken = batch.take(pa.array(rows, pa.int64()))
        yield pa.record_batch([taken["product_id"], taken["price"], taken["valid_from"], pa.array(until, pa.int64()),
                               pa.array(begins, pa.int64()), pa.array(stops, pa.int64())],
                              ["product_id", "price", "valid_from", "valid_until", "recorded_from", "recorded_until"])
