"""Publishing stored tables on plain Parquet.

Parquet has no transaction log, so a table is published by writing a new
version folder and repointing the catalog name only after the write succeeded.
A failed write therefore leaves the previous version readable.  Version folders
sort by time, and the newest one with a ``_SUCCESS`` marker is the table's
current data; that is how a new session finds a table that exists only in
storage.

Only folders that this process wrote itself are ever deleted, and only through
``delete_own``.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtline.session import input_bytes

SUCCESS_MARKER = "_SUCCESS"
FILE_BYTES = 128 << 20  # size that merged files aim at

_OWN: set[str] = set()  # folders that this process wrote


class SchemaMismatchError(ValueError):
    """Raised when an overwrite would change a table's schema."""


def _new_version(root: str) -> str:
    return f"{root.rstrip('/')}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _schema_signature(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def register(spark: SparkSession, name: str, path: str) -> None:
    """Point catalog table ``name`` (``db.table``) at Parquet files in ``path``."""
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    stored = spark.read.parquet(path).schema
    if spark.catalog.tableExists(name) and _schema_signature(spark.table(name).schema) == _schema_signature(stored):
        # Readers find the old rows or the new ones, but never no table.
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
        return
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any storage the cluster mounts."""
    p, fs = _hadoop_path(spark, path)
    return fs.exists(p)


def note_own(path: str) -> None:
    """Remember a folder that this process wrote."""
    _OWN.add(path)


def delete_own(spark: SparkSession, path: str, keep_markers: bool = False) -> bool:
    """Delete a folder if this process wrote it, or only its data; False if another process did."""
    if path not in _OWN:
        return False
    p, fs = _hadoop_path(spark, path)
    for part in [s.getPath() for s in fs.listStatus(p) if not s.getPath().getName().startswith("_")] if keep_markers else [p]:
        fs.delete(part, True)
    _OWN.discard(path)
    return True


def in_fewer_files(rows: DataFrame, paths: list[str]) -> DataFrame | None:
    """The rows stored in ``paths``, dealt to as many tasks as their size needs files; None if they have no more."""
    wanted = max(1, -(-input_bytes(rows.sparkSession, paths) // FILE_BYTES))
    return rows.coalesce(wanted) if len(rows.inputFiles()) > wanted else None


def versions(spark: SparkSession, root: str) -> list[str]:
    """Complete version folders under a table root, oldest first."""
    if not exists(spark, root):
        return []
    found, fs = _hadoop_path(spark, f"{root.rstrip('/')}/v*/{SUCCESS_MARKER}")
    names = sorted(s.getPath().getParent().getName() for s in fs.globStatus(found) or [])
    return [f"{root.rstrip('/')}/{name}" for name in names]


def maintain(spark: SparkSession, name: str, root: str, keep: int = 3) -> None:
    """Merge the small files of table ``name`` and delete its outdated versions, but for the last ``keep``.

    Merged files are a new version, so readers find either all old files or all
    new ones.  Those that still read the previous version can finish.  Versions
    that another process wrote are left alone.
    """
    if not restore(spark, name, root):
        return
    current = latest_version(spark, root)
    merged = in_fewer_files(spark.read.parquet(current), [current])
    if merged is not None:
        publish(merged, name, root)
    for path in versions(spark, root)[:-max(1, keep)]:
        delete_own(spark, path)


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Newest complete version folder under a table root, or None.

    Listing goes through the Hadoop file system, so the root may be on any
    storage the cluster mounts.
    """
    if not exists(spark, root):
        return None
    p, fs = _hadoop_path(spark, root)
    versions = sorted(s.getPath().getName() for s in fs.listStatus(p)
                      if s.isDirectory() and s.getPath().getName().startswith("v"))
    for d in reversed(versions):
        marker, _ = _hadoop_path(spark, f"{root.rstrip('/')}/{d}/{SUCCESS_MARKER}")
        if fs.exists(marker):
            return f"{root.rstrip('/')}/{d}"
    return None


def publish(df: DataFrame, name: str, root: str) -> str:
    """Replace table ``name`` (rows and schema) with ``df``; returns the new version path."""
    path = _new_version(root)
    df.write.mode("errorifexists").parquet(path)
    note_own(path)
    register(df.sparkSession, name, path)
    return path


def publish_keep_schema(df: DataFrame, name: str, root: str) -> str:
    """Replace the rows of ``name`` only if ``df`` has the table's exact schema.

    The first publish defines the schema; a table already registered under the
    name counts, wherever its data lie.  A different schema raises
    ``SchemaMismatchError`` before anything is written, so the previous rows
    stay readable.
    """
    spark = df.sparkSession
    current = latest_version(spark, root) or table_location(spark, name)
    if current is not None and exists(spark, current):
        stored = spark.read.parquet(current).schema
        if _schema_signature(stored) != _schema_signature(df.schema):
            raise SchemaMismatchError(
                f"{name}: schema {df.schema.simpleString()} does not match "
                f"stored {stored.simpleString()}")
    return publish(df, name, root)


def table_location(spark: SparkSession, name: str) -> str | None:
    """Storage location of a catalog table, or None if the catalog lacks it."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter(F.col("col_name") == "Location")
    first = rows.select("data_type").first()
    return None if first is None else first[0]


def restore(spark: SparkSession, name: str, root: str) -> bool:
    """Make ``name`` point at the newest complete version under ``root``; False if there is none.

    A catalog entry left by another job (or none at all, in a new session) is
    replaced, so the table always reflects this root's storage.
    """
    current = latest_version(spark, root)
    if current is None:
        return False
    location = table_location(spark, name)
    if location is None or location.rstrip("/").split(":", 1)[-1] != current.split(":", 1)[-1]:
        register(spark, name, current)
    return True


def export_parquet(df: DataFrame, path: str) -> None:
    """Write a plain Parquet folder for reporting tools, replacing any earlier export."""
    df.write.mode("overwrite").parquet(path)


def export_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Files and rows of a Parquet folder, counted from the files' metadata column.

    Marker and hidden files are not data files and never reach the reader.
    """
    return (spark.read.parquet(path)
            .select(F.col("_metadata.file_path").alias("file"))
            .agg(F.count_distinct("file").cast("long").alias("files"),
                 F.count(F.lit(1)).cast("long").alias("rows")))
