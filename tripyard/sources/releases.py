"""Stored tables that change by releases.

A release names, for each table, the folders that hold its rows. Writing a
table adds folders beside the old ones; readers see them once the release is
complete, all tables at the same moment. A load that stops leaves the previous
release as it was, and a second writer that began from the same release gets an
error instead of undoing the first one's work.

    <root>/_releases/<number>.json           what each release holds
    <root>/<table>/release=<id>/<partition>  Parquet files, never changed

Old folders stay readable for jobs that still use them. Whoever owns the store
may delete those that the newest release does not name.

The release file is moved into place complete. Stores that replace a file when
another one is moved onto it, as some object stores do, need one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.operators.joins import without_keys
from tripyard.sources.sinks import remove_folder

#: Characters that Spark writes as %XX in the folder name of a partition.
ESCAPED = "\"#%'*/:=?\\{[]^"
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


class ReleaseConflict(RuntimeError):
    """Another writer completed a release since this one began."""


def partition_folder(columns: list[str], values: tuple) -> str:
    """The folder of one partition, as Spark names it."""
    def name(value) -> str:
        if value is None or value == "":
            return NO_VALUE
        return "".join(f"%{ord(c):02X}" if c in ESCAPED or c < " " else c for c in str(value))

    return "/".join(f"{column}={name(value)}" for column, value in zip(columns, values))


def gathered(rows: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rows gathered by partition in tasks of even size: a few large files each instead of one from every task."""
    return rows.hint("rebalance", *partition_by)


class Snapshot:
    """The tables of one release, or of none yet."""

    def __init__(self, spark: SparkSession, root: str, number: int, tables: dict[str, dict]):
        self.spark, self.root, self.number, self.tables = spark, root, number, tables

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, folders: list[str] | None = None) -> DataFrame:
        """A table as released, partition columns included; its stored schema is used, so no file footer is read."""
        table = self.tables[name]
        schema = T.StructType.fromJson(table["schema"])
        folders = table["folders"] if folders is None else folders
        if not folders:
            return self.spark.createDataFrame([], schema)
        base = f"{self.root}/{name}"
        rows = self.spark.read.schema(T.StructType([*schema.fields, T.StructField("release", T.StringType())]))
        return rows.option("basePath", base).parquet(*[f"{base}/{f}" for f in folders]).select(*schema.names)


class Release(Snapshot):
    """A release in the making: starts from the tables of the previous one, and reads what it has written itself."""

    def __init__(self, before: Snapshot, compression: str | None = None):
        super().__init__(before.spark, before.root, before.number, dict(before.tables))
        self.id, self.compression = uuid.uuid4().hex, compression
        self.written: list[str] = []

    def _save(self, name: str, rows: DataFrame, partition_by: list[str], lookup_columns: list[str],
              gather: bool = True) -> str:
        folder = f"{self.root}/{name}/release={self.id}-{len(self.written)}"
        self.written.append(folder)
        self._append(rows, folder, partition_by, lookup_columns, gather)
        return folder

    def _append(self, rows: DataFrame, folder: str, partition_by: list[str], lookup_columns: list[str],
                gather: bool = True) -> None:
        rows = gathered(rows, partition_by) if gather else rows
        writer = rows.write.mode("append").partitionBy(*partition_by)
        if self.compression:
            writer = writer.option("compression", self.compression)
        for column in lookup_columns:
            # Sized by the values that a file holds; a fixed size would add a megabyte to the smallest file.
            writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true").option(
                "parquet.bloom.filter.adaptive.enabled", "true").option(
                f"parquet.bloom.filter.candidates.number#{column}", "10")
        writer.parquet(folder)

    def _folders(self, name: str, folder: str, depth: int) -> list[str]:
        """The partitions below a folder of this release, as paths below the table's own folder."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        pattern = jvm.org.apache.hadoop.fs.Path(folder + "/*=*" * depth)
        found = []
        for status in pattern.getFileSystem(conf).globStatus(pattern) or []:
            path, parts = status.getPath(), []
            for _ in range(depth + 1):
                parts.append(path.getName())
                path = path.getParent()
            found.append("/".join(reversed(parts)))
        return sorted(found)

    def write(self, name: str, rows: DataFrame, partition_by: list[str] | None = None,
              lookup_columns: list[str] | None = None, gather: bool = True) -> DataFrame:
        """Replace a whole table; returns it as written. Files keep Bloom filters of the lookup columns.

        Without `gather`, each task writes the rows that it has, and nothing is shuffled.
        """
        partition_by, lookup_columns = partition_by or [], lookup_columns or []
        folder = self._save(name, rows, partition_by, lookup_columns, gather)
        self.tables[name] = {"schema": rows.schema.jsonValue(), "partition_by": partition_by, "lookup_columns": lookup_columns,
                             "folders": self._folders(name, folder, len(partition_by))}
        return self.read(name)

    def merge(self, name: str, batch: DataFrame, key: list[str], partition_by: list[str], gather: bool = True) -> DataFrame:
        """Replace stored rows whose key occurs in batch, insert the batch, keep the rest.

        Each key must live in one partition (the partition columns depend on
        the key). Only partitions that the batch touches are read and written,
        every row once. The first merge creates the table, and repeating one
        with the same batch changes nothing.
        """
        if name not in self:
            return self.write(name, batch, partition_by, gather=gather)
        table = self.tables[name]
        columns = T.StructType.fromJson(table["schema"]).names
        folder = self._save(name, batch.select(*columns), partition_by, table["lookup_columns"], gather)
        fresh = self._folders(name, folder, len(partition_by))
        touched = {f.split("/", 1)[1] for f in fresh}
        old = [f for f in table["folders"] if f.split("/", 1)[1] in touched]
        if old:
            kept = without_keys(self.read(name, old), self.read(name, fresh), key)
            # Stored rows lie together already.
            self._append(kept, folder, partition_by, table["lookup_columns"], gather=False)
        self.tables[name] = {**table, "folders": sorted(set(table["folders"]) - set(old)) + fresh}
        return self.read(name)

    def replace_partitions(self, name: str, rows: DataFrame, touched: DataFrame) -> DataFrame:
        """Replace the partitions listed in touched by rows, which lie in those; a partition left without rows goes."""
        table = self.tables[name]
        # A few values per partition, never rows.
        gone = {partition_folder(table["partition_by"], tuple(r)) for r in touched.select(*table["partition_by"]).distinct().collect()}
        folder = self._save(name, rows.select(*T.StructType.fromJson(table["schema"]).names), table["partition_by"],
                            table["lookup_columns"])
        kept = [f for f in table["folders"] if f.split("/", 1)[1] not in gone]
        self.tables[name] = {**table, "folders": kept + self._folders(name, folder, len(table["partition_by"]))}
        return self.read(name)


class TableStore:
    """The stored tables below one folder, written with `compression` (None: the session's own)."""

    def __init__(self, spark: SparkSession, root: str, compression: str | None = None):
        self.spark, self.root, self.compression = spark, root.rstrip("/"), compression

    def _place(self, name: str = ""):
        """(file system, path) of a release file, or of the folder of all."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_releases/{name}".rstrip("/"))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def current(self) -> Snapshot:
        """The newest complete release. Tables read from one snapshot always belong together."""
        store, folder = self._place()
        names = [s.getPath().getName() for s in store.listStatus(folder)] if store.exists(folder) else []
        numbers = [int(n.removesuffix(".json")) for n in names if n.endswith(".json")]
        if not numbers:
            return Snapshot(self.spark, self.root, 0, {})
        text = self.spark.read.text(f"{self.root}/_releases/{max(numbers)}.json", wholetext=True).first()[0]
        return Snapshot(self.spark, self.root, max(numbers), json.loads(text))

    def read(self, name: str) -> DataFrame:
        return self.current().read(name)

    @contextmanager
    def release(self) -> Iterator[Release]:
        """All writes inside the block become visible together at its end, or not at all if it fails."""
        new = Release(self.current(), self.compression)
        try:
            yield new
            if new.written:
                self._complete(new)
        except BaseException:
            for folder in new.written:
                remove_folder(self.spark, folder)
            raise

    def _complete(self, new: Release) -> None:
        store, draft = self._place(f"{new.id}.draft")
        _, final = self._place(f"{new.number + 1}.json")
        out = store.create(draft, False)
        out.write(bytearray(json.dumps(new.tables).encode()))
        out.close()
        if store.exists(final) or not store.rename(draft, final):
            store.delete(draft, False)
            raise ReleaseConflict(f"release {new.number + 1} of {self.root} was completed by another writer")
