"""Writing results as tables on plain Parquet.

Parquet folders have no transactions, so three layouts are used:

* ``create_table_as``: one folder, written only when absent (``ignore``
  mode), so a rerun does nothing.
* Snapshot tables: a folder of complete versions ``v000001``, ``v000002``...
  Each refresh writes the whole table as a new version and readers take the
  newest version that finished (Spark's committer writes ``_SUCCESS`` last),
  so a failed or half-written refresh is never read.
* Append tables: the same version folders, each holding the rows of one
  insert; the table is their union.  An insert is staged under a hidden
  folder, checked for repeated keys, and only then renamed into place.

Paths may be on any Hadoop file system; folder listing and renames go
through the session's Hadoop configuration.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_PREFIX = "v"


class KeyViolation(ValueError):
    """Raised when an insert would repeat a key."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (none if it is absent)."""
    if not path_exists(spark, path):
        return []
    fs, jpath = _fs(spark, path)
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def _complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def version_name(number: int) -> str:
    return f"{VERSION_PREFIX}{number:06d}"


def versions(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the complete versions of a table, ascending."""
    if not path_exists(spark, table):
        return []
    fs, jpath = _fs(spark, table)
    found = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX) and name[1:].isdigit():
            if _complete(spark, f"{table.rstrip('/')}/{name}"):
                found.append(int(name[1:]))
    return sorted(found)


def cast_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def create_table_as(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` at ``path`` unless a table is already there.

    Returns the table as stored afterwards.
    """
    df.write.mode("ignore").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_snapshot(df: DataFrame, table: str, number: int | None = None) -> str:
    """Write ``df`` as a new complete version of a snapshot table.

    With an explicit ``number`` (a stream batch id, say) an already complete
    version of that number is left as it is, which makes a replay harmless;
    a half-written one is replaced.
    """
    spark = df.sparkSession
    if number is None:
        existing = versions(spark, table)
        number = (existing[-1] + 1) if existing else 1
    target = f"{table.rstrip('/')}/{version_name(number)}"
    if _complete(spark, target):
        return target
    df.write.mode("overwrite").parquet(target)
    return target


def latest_snapshot(spark: SparkSession, table: str) -> str | None:
    found = versions(spark, table)
    return f"{table.rstrip('/')}/{version_name(found[-1])}" if found else None


def read_snapshot(spark: SparkSession, table: str, schema: T.StructType, number: int | None = None) -> DataFrame | None:
    """The newest complete version (or version ``number``); None if absent."""
    if number is None:
        path = latest_snapshot(spark, table)
    else:
        path = f"{table.rstrip('/')}/{version_name(number)}"
        path = path if _complete(spark, path) else None
    return spark.read.schema(schema).parquet(path) if path else None


def read_appended(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Every insert of an append table; an empty frame if there is none."""
    found = versions(spark, table)
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table.rstrip('/')}/{version_name(n)}" for n in found])


def _has_rows(df: DataFrame) -> bool:
    return len(df.limit(1).collect()) > 0


def insert_into(df: DataFrame, table: str, schema: T.StructType, key: Sequence[str]) -> DataFrame:
    """Append ``df``, cast to ``schema``, to an append table.

    The whole insert fails with ``KeyViolation`` when a key repeats inside the
    new rows or is already in the table; nothing is added then.  The rows are
    computed once: they are staged, checked by scanning the staged key
    columns, and renamed into place.
    """
    spark = df.sparkSession
    key = list(key)
    staging = f"{table.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    cast_to(df, schema).write.mode("errorifexists").parquet(staging)
    staged = spark.read.schema(schema).parquet(staging)
    repeated = staged.groupBy(*key).count().filter(F.col("count") > 1)
    fs, jstaging = _fs(spark, staging)
    clash = False
    if versions(spark, table):
        existing = read_appended(spark, table, schema)
        clash = _has_rows(staged.select(*key).join(existing.select(*key), key, "left_semi"))
    if clash or _has_rows(repeated):
        fs.delete(jstaging, True)
        raise KeyViolation(f"insert into {table} repeats a key of {key}")
    found = versions(spark, table)
    number = (found[-1] + 1) if found else 1
    _, jtarget = _fs(spark, f"{table.rstrip('/')}/{version_name(number)}")
    if not fs.rename(jstaging, jtarget):
        raise OSError(f"could not commit insert into {table}")
    return read_appended(spark, table, schema)
