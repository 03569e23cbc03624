"""The warehouse: Parquet tables that one load replaces all at once.

Each table is a folder of segments. A load first puts its rows into new segments,
then adds one entry to the warehouse's log; readers read the segments that the log
names. The entry appears whole or not at all, so a load that stops before it leaves
nothing visible, a restart ends with exactly the rows of one run, and readers never
see a half-replaced table. Entries have names of their own, so that no writer waits
for another: of two loads at once, the one whose entry sorts last counts.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import LOAD_ORDER, WAREHOUSE_DDL
from .files import Folder

_ENTRY = re.compile(r"(\d{12})-[0-9a-f]+\.json")


@dataclass
class Load:
    """One entry of the log: what it did to which tables."""

    name: str
    at: int  # milliseconds, by the file system's clock
    tables: dict = field(default_factory=dict)  # table -> {"mode": ..., "segments": [...]}
    restores: str | None = None


@dataclass(frozen=True)
class Leftovers:
    """Segments that no table uses any more: those deleted, and those that earlier runs made."""

    deleted: list
    remaining: list


class Warehouse:
    """Tables under one root folder, e.g. a folder in the shared file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = Folder(spark, f"{self.root}/_log")
        self._made: set = set()
        self._unfinished: set = set()

    def loads(self) -> list[Load]:
        """All loads, oldest first."""
        names = sorted((name, at) for name, at in self.log.names().items() if _ENTRY.fullmatch(name))
        return [Load(name, at, **json.loads(self.log.read(name))) for name, at in names]

    def _commit(self, tables: dict, restores: str | None = None) -> str:
        # Entries are numbered, not timed: a writer whose clock is late still comes last.
        last = max((int(found[1]) for found in map(_ENTRY.fullmatch, self.log.names()) if found), default=0)
        name = f"{last + 1:012d}-{uuid.uuid4().hex}.json"
        self.log.write(name, json.dumps({"tables": tables, "restores": restores}))
        return name

    def write_all(self, tables: dict, mode: str = "replace") -> str:
        """Writes several tables, which readers see together, and returns the load's name.

        `mode` is 'replace' or 'append'.
        """
        if mode not in ("replace", "append"):
            raise ValueError(f"unknown write mode {mode!r}")
        segments = {name: f"{name}/seg-{uuid.uuid4().hex}" for name in tables}
        self._unfinished.update(segments.values())
        try:
            for name, df in tables.items():
                self._made.add(segments[name])
                df.write.mode("errorifexists").parquet(f"{self.root}/{segments[name]}")
            return self._commit({name: {"mode": mode, "segments": [segment]} for name, segment in segments.items()})
        finally:
            self._unfinished.difference_update(segments.values())

    def write(self, name: str, df: DataFrame, mode: str = "replace") -> str:
        """Writes one table; see `write_all`."""
        return self.write_all({name: df}, mode)

    @staticmethod
    def _after(state: dict, load: Load) -> dict:
        """The segments of each table after one more load."""
        changed = {name: [*(state.get(name, []) if change["mode"] == "append" else []), *change["segments"]]
                   for name, change in load.tables.items()}
        return state | changed

    def segments(self, name: str) -> list:
        """The folders that hold the table's rows, oldest first."""
        return [f"{self.root}/{s}" for s in reduce(self._after, self.loads(), {}).get(name, [])]

    def exists(self, name: str) -> bool:
        return bool(self.segments(name))

    def read(self, name: str) -> DataFrame:
        paths = self.segments(name)
        if not paths:
            raise FileNotFoundError(f"table {name} has no committed rows under {self.root}")
        return self.spark.read.parquet(*paths)

    def row_counts(self, names=LOAD_ORDER) -> DataFrame:
        """One row per table: table_name and row_count."""
        return reduce(DataFrame.unionByName, [
            self.read(n).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(n).alias("table_name"), "row_count") for n in names
        ])

    def restore(self, load: str | None = None) -> str:
        """Brings the tables back to their state after an earlier load, all at once.

        `load` is the name of a load (see `loads`), by default the one before the last.
        Tables that did not exist then stay as they are. A load that is unknown, or
        whose data is no longer stored, is an error that changes nothing.
        """
        loads = self.loads()
        if load is None:
            real = [entry.name for entry in loads if entry.restores is None]
            if len(real) < 2:
                raise LookupError(f"no load before the last one under {self.root}")
            load = real[-2]
        names = [entry.name for entry in loads]
        if load not in names:
            raise LookupError(f"no load {load} under {self.root}")
        state = reduce(self._after, loads[:names.index(load) + 1], {})
        gone = [s for segments in state.values() for s in segments if not self._table(s).exists(s.split("/")[1])]
        if gone:
            raise LookupError(f"load {load} is no longer stored: {', '.join(gone)}")
        return self._commit({name: {"mode": "replace", "segments": segments} for name, segments in state.items()}, restores=load)

    def _table(self, segment: str) -> Folder:
        return Folder(self.spark, f"{self.root}/{segment.split('/')[0]}")

    def unused_since(self) -> dict:
        """Segments that no table uses, with the milliseconds when that began.

        For data of a load that never ended, that is when its folder last changed.
        """
        state, since, tables = {}, {}, set()
        for load in self.loads():
            after = self._after(state, load)
            tables |= set(after)
            used, before = ({s for segments in x.values() for s in segments} for x in (after, state))
            since |= dict.fromkeys(before - used, load.at)
            since = {s: at for s, at in since.items() if s not in used}
            state = after
        used = {s for segments in state.values() for s in segments}
        stored = {f"{table}/{name}": at for table in tables for name, at in Folder(self.spark, f"{self.root}/{table}").names().items() if "seg-" in name}
        return {s: since.get(s, at) for s, at in stored.items() if s not in used | self._unfinished}

    def cleanup(self, keep_seconds: float) -> Leftovers:
        """Deletes data that no table has used for `keep_seconds`.

        Readers that began earlier may still read replaced data, so keep it for longer
        than any of them runs. Only segments that this object has written are deleted;
        those of other runs are returned as `remaining`, for whoever looks after the
        storage. Tables stay complete if the clean-up stops at any point.
        """
        now = max([time.time() * 1000, *self.log.names().values()])
        limit = now - keep_seconds * 1000
        old = sorted(s for s, at in self.unused_since().items() if at <= limit)
        mine = [s for s in old if s in self._made]
        for segment in mine:
            # Renamed first, so that a half-deleted segment is never taken for a whole one.
            table, name = self._table(segment), segment.split("/")[1]
            table.move(name, f"_old-{name}")
            table.delete(f"_old-{name}")
        return Leftovers(mine, [s for s in old if s not in self._made])

    def stored_rows(self, names=LOAD_ORDER) -> DataFrame:
        """One row per table: table_name and stored_rows, the rows of all its data files, used or not."""
        return reduce(DataFrame.unionByName, [
            self.spark.read.parquet(f"{self.root}/{n}/seg-*").agg(F.count(F.lit(1)).alias("stored_rows"))
            .select(F.lit(n).alias("table_name"), "stored_rows") for n in names
        ])


def reload_warehouse(tables: dict, warehouse: Warehouse) -> DataFrame:
    """Full refresh: replaces every table, all at once, and returns row counts."""
    warehouse.write_all({name: tables[name] for name in LOAD_ORDER})
    return warehouse.row_counts()


def append_warehouse(tables: dict, warehouse: Warehouse) -> DataFrame:
    """Appends to every table, checking nothing already stored."""
    warehouse.write_all({name: tables[name] for name in LOAD_ORDER}, "append")
    return warehouse.row_counts()


def create_warehouse(spark: SparkSession, location: str, database: str | None = None) -> None:
    """Creates the three typed catalog tables if absent, with their length
    limits, decimal scales and the is_anomaly default, stored as Parquet."""
    prefix = f"{database}." if database else ""
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.conf.set("spark.sql.defaultColumn.enabled", "true")
    for name in LOAD_ORDER:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {prefix}{name} ({WAREHOUSE_DDL[name]}) "
                  f"USING parquet LOCATION '{location.rstrip('/')}/{name}'")


def write_clustered(fact: DataFrame, path: str, partitions: int | None = None, cluster_by=("customer_id", "date"),
                    within_files=("category", "spending_type"), row_group_bytes: int = 32 * 1024**2) -> None:
    """Stores the fact split by year, in files by customer and date, sorted by category and spending type inside.

    Range partitioning on (year, customer, date) gives each file a contiguous key
    range, so a filter on customers or dates skips files; a customer holding many rows
    is spread over several files by date. The order inside a file lets a filter on
    category or spending type, where there are such columns, skip most row groups. Years that the new
    rows lack disappear.
    """
    df = fact.withColumn("year", F.year("date"))
    keys = ["year", *cluster_by]
    df = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    (df.sortWithinPartitions("year", *[c for c in within_files if c in fact.columns], *cluster_by)
     .write.mode("overwrite").option("partitionOverwriteMode", "static").option("parquet.block.size", row_group_bytes)
     .partitionBy("year").parquet(path))
