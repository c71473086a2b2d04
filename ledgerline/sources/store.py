"""A versioned ledger store: readers see one complete snapshot, never a half-written one.

Each version writes its new table parts under `<root>/v=<n>/` and becomes visible
only when its manifest `<root>/_manifests/<n>.json` is written, by a rename of a
finished temporary file. A manifest lists, for every table, the Parquet folders
that make it up and the table's schema, so an append adds one folder and keeps
the earlier ones, while a rewrite replaces the list. Nothing the current
snapshot reads is ever overwritten. A single writer per store is assumed.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

# Metadata that a version takes over from the one before unless it is given anew: the highest transaction
# id ever given, and the finished stages of a job that publishes several versions.
LASTING = ("highest_transaction_id", "stages")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically: a finished temporary file renamed into place."""
    jvm = spark.sparkContext._jvm
    fs, target = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, target):
        raise IOError(f"could not publish {path}")


def _read_text(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


@dataclass
class Snapshot:
    """One committed version: table name -> list of Parquet folders, plus free-form metadata."""

    spark: SparkSession
    version: int
    tables: dict = field(default_factory=dict)
    meta: dict = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        entry = self.tables[name]
        schema = T.StructType.fromJson(entry["schema"])
        parts = entry["parts"]
        if not parts:
            return self.spark.createDataFrame([], schema)
        if "buckets" in entry:
            return self.spark.read.schema(schema).parquet(*parts)
        # Parts may differ in how they are partitioned, so each is read from its own root.
        return reduce(DataFrame.unionByName, [self.spark.read.schema(schema).parquet(p).select(*schema.names)
                                              for p in parts])

    def read_buckets(self, name: str, buckets: list[int]) -> DataFrame:
        """Only the rows of some buckets of a table that was written by `write_buckets`."""
        entry = self.tables[name]
        schema = T.StructType.fromJson(entry["schema"])
        parts = [part for b in buckets for part in entry["buckets"].get(str(b), [])]
        return self.spark.read.schema(schema).parquet(*parts) if parts else self.spark.createDataFrame([], schema)

    def parts(self, name: str) -> list:
        return list(self.tables[name]["parts"])


class VersionedStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _manifest_dir(self) -> str:
        return f"{self.root}/_manifests"

    def versions(self) -> list[int]:
        fs, p = _fs(self.spark, self._manifest_dir())
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.endswith(".json") and name[:-5].isdigit():
                out.append(int(name[:-5]))
        return sorted(out)

    def latest(self) -> Snapshot | None:
        versions = self.versions()
        if not versions:
            return None
        return self.snapshot(versions[-1])

    def snapshot(self, version: int) -> Snapshot:
        doc = json.loads(_read_text(self.spark, f"{self._manifest_dir()}/{version}.json"))
        return Snapshot(self.spark, version, doc["tables"], doc.get("meta", {}))

    def begin(self) -> "PendingVersion":
        versions = self.versions()
        number = versions[-1] + 1 if versions else 0
        base = self.snapshot(versions[-1]) if versions else None
        return PendingVersion(self, number, base)


class PendingVersion:
    """A version being written; invisible to readers until commit()."""

    def __init__(self, store: VersionedStore, number: int, base: Snapshot | None):
        self.store = store
        self.number = number
        self.base = base
        self.tables: dict = {}

    @property
    def folder(self) -> str:
        return f"{self.store.root}/v={self.number}"

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
              append: bool = False) -> None:
        """Write `df` as a new part of table `name`; with append=True the earlier parts stay."""
        path = f"{self.folder}/{name}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        parts = []
        if append and name in self.tables:
            parts = list(self.tables[name]["parts"])
        elif append and self.base is not None and name in self.base.tables:
            parts = self.base.parts(name)
        self.tables[name] = {
            "parts": parts + [path],
            "schema": json.loads(df.schema.json()),
            "partitioned": bool(partition_by),
        }

    def write_buckets(self, name: str, df: DataFrame, bucket: Column, buckets: list[int],
                      append: bool = False) -> None:
        """Replace some buckets of table `name` by the rows of `df`, and keep its other buckets as they are.

        `bucket` gives the number of each row's bucket, which must be one of `buckets`. With append=True
        the rows are added to what these buckets hold.
        """
        path = f"{self.folder}/{name}-{uuid.uuid4().hex[:8]}"
        df.withColumn("_bucket", bucket).repartition(max(1, len(buckets)), "_bucket").write.mode(
            "errorifexists").partitionBy("_bucket").parquet(path)
        entry = self.tables.get(name) or (self.base.tables.get(name) if self.base else None) or {"buckets": {}}
        held = {b: parts for b, parts in entry["buckets"].items() if append or int(b) not in set(buckets)}
        fs, folder = _fs(self.store.spark, path)
        for status in fs.listStatus(folder):
            found = status.getPath().getName()
            if found.startswith("_bucket="):
                number = found.removeprefix("_bucket=")
                held[number] = [*held.get(number, []), f"{path}/{found}"]
        self.tables[name] = {"parts": [part for parts in held.values() for part in parts], "buckets": held, "schema": json.loads(df.schema.json()),
                             "partitioned": False}

    def read(self, name: str) -> DataFrame:
        """A table as this version will hold it."""
        return Snapshot(self.store.spark, self.number, self.tables).read(name)

    def read_buckets(self, name: str, buckets: list[int]) -> DataFrame:
        """Some buckets of a table as this version will hold it."""
        return Snapshot(self.store.spark, self.number, self.tables).read_buckets(name, buckets)

    def reference(self, name: str, paths: list[str], schema: T.StructType) -> None:
        """Make table `name` consist of existing Parquet folders, without copying them."""
        self.tables[name] = {"parts": list(paths), "schema": json.loads(schema.json()), "partitioned": False}

    def carry(self, *names: str) -> None:
        """Keep tables of the previous version unchanged."""
        for name in names:
            if name not in self.tables and self.base is not None and name in self.base.tables:
                self.tables[name] = self.base.tables[name]

    def commit(self, meta: dict | None = None) -> Snapshot:
        meta = dict(meta or {})
        if self.base is not None:
            self.carry(*self.base.tables.keys())
            meta = {k: v for k, v in self.base.meta.items() if k in LASTING} | meta
        doc = {"version": self.number, "tables": self.tables, "meta": meta}
        fs, p = _fs(self.store.spark, self.store._manifest_dir())
        fs.mkdirs(p)
        if self.number in self.store.versions():
            raise RuntimeError(f"version {self.number} of {self.store.root} was published by another writer")
        _write_text(self.store.spark, f"{self.store._manifest_dir()}/{self.number}.json", json.dumps(doc))
        return Snapshot(self.store.spark, self.number, self.tables, meta)
