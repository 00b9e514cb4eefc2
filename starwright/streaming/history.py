"""The Type 2 product dimension maintained from the change feed read as a stream.

Each micro-batch appends its changes (one recorded attempt per batch, so a
replay after a stop never counts a change twice) and rebuilds the history
from every change received so far with the closed-form replay, then writes
the dimension as an upsert on ``product_key``.  A change delivered twice, even
days later, collapses on its ``change_id`` and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import dimensions as D
from ..plans import history as H
from ..sources import Source
from .transactions import _read_versions, _write_batch, latest_versions, read_stream

CHANGE_SCHEMA = ("change_id bigint, entity string, member_id string, attribute string, "
                 "new_value string, changed_at timestamp")
PRODUCT_SCHEMA = ("product_key bigint, product_id string, product_name string, "
                  "category_id string, category_name string, vendor_id string, "
                  "vendor_name string, product_type string, sales_product_price decimal(7,2), "
                  "rental_product_price_daily decimal(7,2), "
                  "rental_product_price_weekly decimal(7,2), dv_from date, dv_until date, "
                  "current_status string")


def run_product_history_stream(spark: SparkSession, folder: str, source: Source,
                               start: DataFrame, root: str) -> None:
    """Consume every available change file; keep the dimension under ``root/dimension``."""
    changes = read_stream(spark, folder, "member_changes")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{root}/changes", batch_id)
        received = (_read_versions(spark, f"{root}/changes", CHANGE_SCHEMA)
                    .filter(F.col("batch_id") <= batch_id).drop("batch_id"))
        history = H.scd2_products_history(source.with_tables(member_changes=received), start)
        current = current_dimension(spark, root)
        changed = history.select(*D.PRODUCT_COLUMNS).subtract(current)
        # A later change can cancel a version; its key is then marked as empty.
        gone = current.join(history.select("product_key"), "product_key", "left_anti").select(
            "product_key", *[F.lit(None).cast(current.schema[c].dataType).alias(c)
                             for c in D.PRODUCT_COLUMNS if c != "product_key"])
        _write_batch(changed.unionByName(gone), f"{root}/dimension", batch_id)

    query = (changes.writeStream.foreachBatch(per_batch)
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The product dimension as the stream has written it: the latest row per product_key."""
    versions = _read_versions(spark, f"{root}/dimension", PRODUCT_SCHEMA)
    return latest_versions(versions, versions.select("product_key", "batch_id"),
                           ["product_key"]).filter("product_id IS NOT NULL").select(
                               *D.PRODUCT_COLUMNS)
