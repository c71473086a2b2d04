"""Reading the ledger tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources import schemas


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds it with another type."""


@dataclass(frozen=True)
class Ledger:
    """The four ledger tables as DataFrames."""

    users: DataFrame
    categories: DataFrame
    transactions: DataFrame
    audit: DataFrame

    def replace(self, **tables: DataFrame) -> "Ledger":
        fields = {
            "users": self.users,
            "categories": self.categories,
            "transactions": self.transactions,
            "audit": self.audit,
        }
        fields.update(tables)
        return Ledger(**fields)


def table_path(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check a DataFrame against the declared schema of `name` and select its columns in order.

    Raises SchemaMismatch when a column is missing or has another type.
    """
    declared = schemas.TABLES[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*declared.fieldNames())


# (table name, location, modification time) of stored tables whose schema was checked.
_CHECKED: set = set()


def _modified(spark: SparkSession, location: str) -> int:
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(location)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getFileStatus(target).getModificationTime())


def read_table(spark: SparkSession, path: str, name: str, recheck: bool = False) -> DataFrame:
    """Read one stored table from the folder `path` with its declared schema.

    The stored schema is checked against the declared one (from the Parquet
    footer) the first time a location is read in this process, and again when
    its modification time changes or `recheck` is set; a mismatch raises
    SchemaMismatch. The scan itself stays lazy.
    """
    location = table_path(path, name)
    key = (name, location, _modified(spark, location))
    if recheck or key not in _CHECKED:
        conform(spark.read.parquet(location), name)
        _CHECKED.add(key)
    return spark.read.schema(schemas.TABLES[name]).parquet(location)


def load_ledger(spark: SparkSession, path: str, recheck: bool = False) -> Ledger:
    """Read the four ledger tables from a folder holding one Parquet dataset per table."""
    return Ledger(
        users=read_table(spark, path, "ledger_users", recheck),
        categories=read_table(spark, path, "ledger_categories", recheck),
        transactions=read_table(spark, path, "ledger_transactions", recheck),
        audit=read_table(spark, path, "transaction_audit_log", recheck),
    )


def ledger_from_rows(spark: SparkSession, users=(), categories=(), transactions=(), audit=()) -> Ledger:
    """Build a ledger from literal rows (tuples or dicts in declared column order)."""

    def frame(rows, name):
        return spark.createDataFrame(list(rows), schemas.TABLES[name])

    return Ledger(
        users=frame(users, "ledger_users"),
        categories=frame(categories, "ledger_categories"),
        transactions=frame(transactions, "ledger_transactions"),
        audit=frame(audit, "transaction_audit_log"),
    )


def frame_from_rows(spark: SparkSession, name: str, rows) -> DataFrame:
    """Build one table of the declared schema `name` from literal rows."""
    return spark.createDataFrame(list(rows), schemas.TABLES[name])


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as a file stream with its declared schema.

    A table stored as a folder of Parquet files is streamed from that folder; a
    table stored as a single file is streamed from its parent folder, filtered
    to that file name.
    """
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(table_path(path, name))
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.getFileStatus(target).isDirectory():
        return reader.parquet(table_path(path, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(path)
