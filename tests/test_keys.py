"""Surrogate keys: the parallel numbering equals a global row_number, old keys never move."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starwright.operators.keys import assign_keys, highest_key

from .conftest import ODD, SMALL


@pytest.mark.parametrize("partitions", [1, 3, 11])
@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_parallel_keys_equal_global_row_number(spark, folder, partitions):
    customers = spark.read.parquet(f"{folder}/customers.parquet").select("customerid")
    got = assign_keys(customers, ["customerid"], "k", start_after=7, partitions=partitions,
                      small_rows=0)
    want = customers.withColumn("k", F.row_number().over(Window.orderBy("customerid")) + 7)
    assert sorted(got.collect()) == sorted(want.collect())


def test_small_and_parallel_paths_agree(spark):
    products = spark.read.parquet(f"{SMALL}/products.parquet").select("productid", "productname")
    small = assign_keys(products, ["productid"], "k")
    parallel = assign_keys(products, ["productid"], "k", partitions=5, small_rows=0)
    assert sorted(small.collect()) == sorted(parallel.collect())
    assert highest_key(small, "k") == products.count()


def test_empty_input_has_no_keys(spark):
    empty = spark.createDataFrame([], "id string")
    assert assign_keys(empty, ["id"], "k", small_rows=0).count() == 0
    assert highest_key(assign_keys(empty, ["id"], "k"), "k") == 0
