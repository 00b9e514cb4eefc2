"""Staging and warehouse tables on Parquet folders.

Two namespaces live under one root: ``staging`` (rows with an extraction
stamp and a load flag) and ``warehouse`` (what reports read).  Parquet has no
row-level update, so every table is written one of three ways:

* append-only tables (staged members, acknowledgements) only ever gain files;
* replaced tables (dimensions after a Type 2 run) are written whole to a fresh
  folder and the warehouse then points at it, so a plan never overwrites the
  folder it is reading;
* monthly tables (the staged and published fact, the marts) are divided by month
  and, within a month, by write.  A load adds its rows as new parts.  A
  correction writes the month anew and lists that part instead of the old ones,
  so it costs one month, whatever the length of history.

The load flag of a staged row is not stored in the row: each load run
appends its rows under its own ``run_id`` and, once published, appends the
run to a small acknowledgement table.  ``loaded`` is "my run was
acknowledged", so setting the flag costs one tiny append instead of a
rewrite of the staged fact, and a retry after a stop between publish and
acknowledge re-publishes nothing because publishing anti-joins on the key.

Which folder and which parts hold a table, and with what columns, is itself
recorded under the root, one small file per change.  A later session finds
everything again from the root alone.  Files count from the moment they are
recorded, so what a stopped write left behind is never read.  Nothing is ever
removed.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import scratch_path
from ..sources import ts_literal
from .tables import WAREHOUSE_SCHEMAS

STAGING = "staging"
WAREHOUSE = "warehouse"
_CATALOG = "name string, path string, columns string, parts array<string>, recorded long"


@dataclass(frozen=True)
class Table:
    """Where a table's rows are; ``parts`` lists those of a monthly table, as month and time of writing."""

    path: str
    columns: StructType
    parts: tuple[str, ...] | None = None

    def written(self) -> dict[int, int]:
        """The latest time of writing of each month."""
        times: dict[int, int] = {}
        for part in self.parts or ():
            month, at = map(int, part.split("-"))
            times[month] = max(at, times.get(month, 0))
        return times


@dataclass
class Warehouse:
    """Staging and warehouse tables under ``root``; ``tables`` maps a name to where its rows are."""

    spark: SparkSession
    root: str
    tables: dict[str, Table] = field(default_factory=dict)
    #: Monthly tables by folder, as last listed: their many folders are listed once a write, not once a read.
    listed: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def create(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """A new, empty warehouse under ``root`` (default: a fresh checkpoint sub-folder)."""
        return cls(spark, root or scratch_path(spark, "warehouse"))

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Warehouse":
        """The warehouse that earlier sessions have built under ``root``."""
        # One row per table reaches the driver.
        latest = (spark.read.schema(_CATALOG).json(f"{root}/catalog/*").groupBy("name")
                  .agg(F.max_by(F.struct("path", "columns", "parts"), "recorded").alias("now"))).collect()
        return cls(spark, root, {t.name: Table(t.now.path, StructType.fromDDL(t.now.columns),
                                               None if t.now.parts is None else tuple(t.now.parts))
                                 for t in latest})

    # ------------------------------------------------------------ plumbing

    def _name(self, layer: str, table: str) -> str:
        return f"{layer}.{table}"

    def _record(self, tables: dict[str, Table]) -> None:
        """Say where the rows of tables are from now on, all at once, here and for later sessions."""
        now = time.time_ns()
        rows = [(name, t.path, t.columns.toDDL(), t.parts, now) for name, t in tables.items()]
        self.spark.createDataFrame(rows, _CATALOG).coalesce(1).write.json(
            f"{self.root}/catalog/{uuid.uuid4().hex}")
        self.tables.update(tables)

    def _fitted(self, table: str, df: DataFrame) -> DataFrame:
        """``df`` with the declared types; columns that only staging or partitions need stay."""
        if table not in WAREHOUSE_SCHEMAS:
            return df
        declared = StructType.fromDDL(WAREHOUSE_SCHEMAS[table])
        extra = [f for f in df.schema if f.name not in declared.names]
        return df.to(StructType(declared.fields + extra))

    def has(self, layer: str, table: str) -> bool:
        return self._name(layer, table) in self.tables

    def read(self, layer: str, table: str, months: Collection[int] | None = None) -> DataFrame:
        """The rows of a table, or of some ``months`` of it; of staged runs, only those that were recorded.

        Rows of a run that stopped before it was recorded never count, so a
        retry stages them again.
        """
        rows = self._rows(self.tables[self._name(layer, table)], months)
        if layer != STAGING or "extraction_ts" not in rows.columns:
            return rows
        if not self.has(STAGING, f"{table}__runs"):
            return rows.limit(0)
        # One row per load run and month.
        return rows.join(F.broadcast(self.runs(table).select("run_id")), "run_id", "left_semi")

    def _files(self, table: Table) -> DataFrame:
        """All rows and columns in a table's folder, recorded or not."""
        files = self.listed.get(table.path) if table.parts is not None else None
        if files is None:
            files = self.spark.read.schema(table.columns).parquet(table.path)
            if table.parts is not None:
                self.listed[table.path] = files
        return files

    def _rows(self, table: Table, months: Collection[int] | None = None) -> DataFrame:
        if table.parts is None:
            return self._files(table)
        # Both columns are folders, so other months and parts are not even opened.
        wanted = [p for p in table.parts if months is None or int(p.split("-")[0]) in months]
        return self._files(table).filter(F.col("part").isin(wanted)).drop("month", "part")

    def months(self, layer: str, table: str) -> list[int]:
        """The months that a monthly table has rows of, as year * 100 + month."""
        return sorted(self.tables[self._name(layer, table)].written()) if self.has(layer, table) else []

    def outdated_months(self, table: str, source: str) -> list[int]:
        """Months of the warehouse table ``source`` written or emptied since ``table`` was derived from it."""
        derived = self.tables[name].written() if (name := self._name(WAREHOUSE, table)) in self.tables else {}
        facts = self.tables[self._name(WAREHOUSE, source)].written()
        return sorted({m for m, at in facts.items() if at > derived.get(m, 0)} | (derived.keys() - facts.keys()))

    def replace(self, layer: str, table: str, df: DataFrame,
                check: Callable[[DataFrame], None] | None = None) -> DataFrame:
        """Write ``df`` whole to a fresh folder and point the table at it.

        ``check`` runs on the written rows before the table is repointed; if it
        raises, readers keep the previous version.
        """
        path, df = self._fresh(layer, table), self._fitted(table, df)
        df.write.parquet(path)
        written = Table(path, df.schema)
        if check is not None:
            check(self._rows(written))
        self._record({self._name(layer, table): written})
        return self.read(layer, table)

    def append(self, layer: str, table: str, df: DataFrame,
               partition_by: tuple[str, ...] = ()) -> None:
        """Add the rows of ``df`` as new files of the table (created on first use).

        Divided by ``month``, it is a monthly table.
        """
        name = self._name(layer, table)
        written, _ = self._added(name, self._fitted(table, df), partition_by)
        if written != self.tables.get(name):
            self._record({name: written})

    def replace_months(self, layer: str, table: str, df: DataFrame, months: Collection[int],
                       check: Callable[[DataFrame], None] | None = None) -> DataFrame:
        """Let ``df``, with its column ``month``, take the place of all rows of ``months``.

        Other months are neither read nor written; ``check`` is as for :meth:`replace`.
        """
        name = self._name(layer, table)
        written, added = self._added(name, self._fitted(table, df), ("month",), months)
        if check is not None:
            check(self._rows(added))
        self._record({name: written})
        return self.read(layer, table)

    def _added(self, name: str, df: DataFrame, partition_by: tuple[str, ...],
               instead_of: Collection[int] = ()) -> tuple[Table, Table]:
        """Write rows into a table's folder; the table with them, and they alone, still to be recorded."""
        known = self.tables.get(name)
        path = known.path if known else self._fresh(*name.split(".", 1))
        monthly, now = "month" in partition_by, time.time_ns()
        if monthly:
            df = df.withColumn("part", F.concat_ws("-", "month", F.lit(now)))
            partition_by = (*partition_by, "part")
        df.write.mode("append").partitionBy(*partition_by).parquet(path)
        if not monthly:
            return known or Table(path, df.schema), Table(path, df.schema)
        # One value per month written.
        self.listed.pop(path, None)
        new = (self._files(Table(path, df.schema, ())).filter(F.col("part").endswith(f"-{now}"))
               .select("part").distinct().collect())
        parts = tuple(sorted(r.part for r in new))
        kept = [p for p in (known.parts if known else ()) if int(p.split("-")[0]) not in instead_of]
        return Table(path, df.schema, (*kept, *parts)), Table(path, df.schema, parts)

    def _fresh(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}/v-{uuid.uuid4().hex[:12]}"

    # ------------------------------------------------------------ staged rows and acknowledgements

    def stage(self, table: str, rows: DataFrame, extraction_ts: dt.datetime,
              check: Callable[[DataFrame], None] | None = None) -> str:
        """Append ``rows`` to a staged table as one new run stamped ``extraction_ts``.

        The run is also recorded, with its row count and latest stamp, in a
        small run table, so questions about runs never scan the staged rows.
        ``check`` runs on the written rows before that; if it raises, they never count.
        """
        run_id = f"{int(extraction_ts.timestamp() * 1_000_000)}-{uuid.uuid4().hex[:8]}"
        stamped = rows.withColumns({"extraction_ts": ts_literal(extraction_ts),
                                    "run_id": F.lit(run_id)})
        self.append(STAGING, table, stamped,
                    partition_by=("run_id", "month") if "month" in rows.columns else ("run_id",))
        written = self._files(self.tables[self._name(STAGING, table)]).filter(F.col("run_id") == run_id)
        if check is not None:
            check(written)
        self.append(STAGING, f"{table}__runs", _summary(written))
        return run_id

    def runs(self, table: str) -> DataFrame:
        """One row per non-empty run of a staged table (and month): run_id, row_count, latest_stamp."""
        return self.read(STAGING, f"{table}__runs")

    def acknowledge(self, table: str, run_ids: list[str], at: dt.datetime | None = None) -> None:
        """Mark every row of the given runs of a staged table loaded.

        ``at`` is the time of the run that published them, by default the
        latest of their own.
        """
        if not run_ids:
            return
        if at is None:
            latest = self.runs(table).filter(F.col("run_id").isin(run_ids)).agg(
                F.max(F.unix_micros("latest_stamp"))).first()[0]
            published = F.timestamp_micros(F.lit(latest).cast("long"))
        else:
            published = ts_literal(at)
        acks = self.spark.createDataFrame([(r,) for r in run_ids], "run_id string").coalesce(1)
        self.append(STAGING, f"{table}__acks", acks.withColumn("published_at", published))

    def published_by(self, table: str, at: dt.datetime) -> DataFrame:
        """Staged rows that were published by the runs up to ``at``."""
        rows = self.read(STAGING, table)
        acks = (self.read(STAGING, f"{table}__acks").groupBy("run_id")
                .agg(F.min("published_at").alias("published_at"))
                .filter(F.col("published_at") <= ts_literal(at)).select("run_id"))
        # One row per load run.
        return rows.join(F.broadcast(acks), "run_id", "left_semi")

    def staged(self, table: str) -> DataFrame:
        """A staged table with its ``loaded`` flag (acknowledged run) and ``run_id``."""
        rows = self.read(STAGING, table)
        if not self.has(STAGING, f"{table}__acks"):
            return rows.withColumn("loaded", F.lit(False))
        acks = (self.read(STAGING, f"{table}__acks").select("run_id").distinct()
                .withColumn("__ack", F.lit(True)))
        # One row per load run: small whatever the size of the staged table.
        return (rows.join(F.broadcast(acks), "run_id", "left")
                .withColumn("loaded", F.coalesce(F.col("__ack"), F.lit(False)))
                .drop("__ack"))

    def unacknowledged_runs(self, table: str) -> list[str]:
        """Non-empty runs of a staged table not yet acknowledged (one value per load run)."""
        if not self.has(STAGING, f"{table}__runs"):
            return []
        runs = self.runs(table).select("run_id").distinct()
        if self.has(STAGING, f"{table}__acks"):
            runs = runs.join(self.read(STAGING, f"{table}__acks"), "run_id", "left_anti")
        return sorted(r[0] for r in runs.collect())

    def restage(self, table: str, rows: DataFrame) -> None:
        """Replace a staged table whole, and its run table."""
        path, rows = self._fresh(STAGING, table), self._fitted(table, rows)
        rows.write.partitionBy("run_id").parquet(path)
        self._restaged(table, Table(path, rows.schema), _summary(self._rows(Table(path, rows.schema))))

    def restage_months(self, table: str, rows: DataFrame, months: Collection[int]) -> None:
        """Let ``rows`` take the place of all staged rows of ``months``, and correct the run table."""
        written, added = self._added(self._name(STAGING, table), self._fitted(table, rows), ("run_id", "month"), months)
        summary = _summary(self._files(added).filter(F.col("part").isin(list(added.parts))))
        self._restaged(table, written, self.runs(table).filter(~F.col("month").isin(list(months))).unionByName(summary))

    def _restaged(self, table: str, written: Table, runs: DataFrame) -> None:
        path = self._fresh(STAGING, f"{table}__runs")
        runs.write.parquet(path)
        self._record({self._name(STAGING, table): written, self._name(STAGING, f"{table}__runs"): Table(path, runs.schema)})


def _summary(staged: DataFrame) -> DataFrame:
    """One row per run (and month, where rows have one): how many rows it staged, and its latest stamp."""
    return staged.groupBy("run_id", *[c for c in ("month",) if c in staged.columns]).agg(
        F.count(F.lit(1)).alias("row_count"), F.max("extraction_ts").alias("latest_stamp"))
