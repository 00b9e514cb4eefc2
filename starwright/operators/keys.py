"""Surrogate keys assigned in parallel.

``row_number() OVER (ORDER BY k)`` without a partition runs in one task, so
it is used only for inputs proven small (at most ``SMALL_INPUT_ROWS`` rows);
over a unique ordering it is deterministic and needs no materialization.
Larger inputs are range-partitioned on the ordering, sorted inside each
partition and materialized with ``checkpoint()`` (range bounds are sampled,
so the partitioning must be fixed before keys are derived from it).  A key
is then the highest existing key, plus the number of rows in earlier
partitions, plus the row's position inside its partition.  Only one number
per partition reaches the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

#: Largest input numbered by a single ordered window (one task).
SMALL_INPUT_ROWS = 200_000

_PART = "__key_part"
_POS = "__key_pos"


def highest_key(df: DataFrame, key_col: str) -> int:
    """The highest key in ``df`` (0 when it is empty); one scalar reaches the driver."""
    value = df.agg(F.max(key_col)).first()[0]
    return int(value or 0)


def assign_keys(df: DataFrame, order_by: list[Column | str], key_col: str,
                start_after: int = 0, partitions: int | None = None,
                small_rows: int = SMALL_INPUT_ROWS) -> DataFrame:
    """Number the rows of ``df`` 1, 2, ... (after ``start_after``) in ``order_by`` order.

    ``order_by`` must be unique (a natural key).  A large input is materialized,
    so recomputing a lost partition cannot change any key; a small one is
    numbered by a window whose total order gives the same keys every time.
    """
    spark = df.sparkSession
    if small_rows > 0 and df.limit(small_rows + 1).count() <= small_rows:
        order = Window.orderBy(*order_by)
        return df.withColumn(key_col, (F.row_number().over(order) + F.lit(start_after))
                             .cast("long"))
    checkpoint_root(spark)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(partitions, *order_by)
               .sortWithinPartitions(*order_by)
               .withColumn(_PART, F.spark_partition_id())
               .withColumn(_POS, F.monotonically_increasing_id())
               .checkpoint(eager=True))
    # One row per non-empty partition: its size and the id of its first row.
    sizes = sorted(ordered.groupBy(_PART)
                   .agg(F.count(F.lit(1)).alias("n"), F.min(_POS).alias("first"))
                   .collect())
    deltas, before = [], start_after
    for part, count, first in sizes:
        deltas.append((part, before - first))
        before += count
    if not deltas:
        return ordered.withColumn(key_col, F.lit(None).cast("long")).drop(_PART, _POS)
    delta_map = F.create_map(*[F.lit(v) for pair in deltas for v in pair])
    return (ordered
            .withColumn(key_col, (F.col(_POS) + delta_map[F.col(_PART)] + 1).cast("long"))
            .drop(_PART, _POS))
