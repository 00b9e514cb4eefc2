"""Reading the operational source, whole or as it stood at a point in time."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, fields, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import ARRIVING_TABLES, MEMBER_TABLES, SOURCE_SCHEMAS


@dataclass(frozen=True)
class Source:
    """The operational tables as DataFrames, one attribute per table."""

    regions: DataFrame
    stores: DataFrame
    product_vendors: DataFrame
    product_categories: DataFrame
    customers: DataFrame
    products: DataFrame
    rental_products: DataFrame
    sales_transactions: DataFrame
    sold_lines: DataFrame
    rental_transactions: DataFrame
    rented_lines: DataFrame
    member_changes: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, **tables: DataFrame) -> "Source":
        return replace(self, **tables)

    @property
    def spark(self) -> SparkSession:
        return self.regions.sparkSession


def table_names() -> list[str]:
    return [f.name for f in fields(Source)]


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read one source table ``<base_path>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{base_path.rstrip('/')}/{name}.parquet")


def read_source(spark: SparkSession, base_path: str) -> Source:
    """Read every source table below ``base_path``."""
    return Source(**{name: read_table(spark, base_path, name) for name in table_names()})


def ts_literal(value: dt.datetime) -> Column:
    """A timestamp literal that means the same instant whatever the session zone.

    Naive datetimes are taken as UTC.
    """
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def source_as_of(source: Source, as_of: dt.datetime | None) -> Source:
    """The source as it stood at ``as_of``.

    Header and line rows recorded after ``as_of`` and members entered after it
    are left out; reference tables and the change feed are kept whole.  The
    filters sit directly on the scans, so Parquet row groups are skipped.
    """
    if as_of is None:
        return source
    cutoff = ts_literal(as_of)
    changed = {name: source.table(name).filter(F.col("entered_at") <= cutoff)
               for name in ARRIVING_TABLES}
    changed.update({name: source.table(name).filter(F.col("created_at") <= cutoff)
                    for name in MEMBER_TABLES})
    return source.with_tables(**changed)
