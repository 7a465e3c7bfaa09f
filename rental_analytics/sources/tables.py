"""Typed scans of the base tables.

Each table is one Parquet dataset ``<path>/<name>.parquet`` read with its
declared schema, so a file that drifts from the model fails loudly instead of
being silently re-inferred, and Catalyst can prune columns and push filters
into every scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rental_analytics.model import SCHEMAS, TABLE_NAMES


def table_path(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scan one base table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(path, name))


@dataclass
class Tables:
    """The base tables of one data set, read lazily on first use."""

    spark: SparkSession
    path: str
    overrides: dict[str, DataFrame] = field(default_factory=dict)
    opened: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name in self.overrides:
            return self.overrides[name]
        if name not in self.opened:
            self.opened[name] = read_table(self.spark, self.path, name)
        return self.opened[name]

    def reopened(self) -> "Tables":
        """A copy of the bundle that lists each table's files anew, so it sees
        what was added since."""
        return Tables(self.spark, self.path, dict(self.overrides))

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy of the bundle with some tables swapped for other frames."""
        merged = {**self.overrides, **frames}
        return Tables(self.spark, self.path, merged, dict(self.opened))


def load_tables(spark: SparkSession, path: str) -> Tables:
    return Tables(spark, path)


def _type_matches(declared: T.DataType, stored: T.DataType) -> bool:
    if isinstance(declared, T.ArrayType):
        return isinstance(stored, T.ArrayType) and _type_matches(declared.elementType, stored.elementType)
    return declared == stored


def schema_conforms(stored: T.StructType, declared: T.StructType) -> bool:
    """True when every declared column exists with the declared type."""
    found = {f.name: f.dataType for f in stored.fields}
    return all(f.name in found and _type_matches(f.dataType, found[f.name]) for f in declared.fields)


def table_conformance(spark: SparkSession, path: str) -> DataFrame:
    """One row per base table: stored row count and whether it fits the model.

    The stored schema comes from the Parquet footers only; the count is a
    metadata-only aggregate over the typed scan.
    """
    rows = []
    for name in TABLE_NAMES:
        stored = spark.read.parquet(table_path(path, name)).schema
        ok = schema_conforms(stored, SCHEMAS[name])
        rows.append(
            read_table(spark, path, name)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count", F.lit(ok).alias("schema_ok"))
        )
    out = rows[0]
    for frame in rows[1:]:
        out = out.unionByName(frame)
    return out


def load_tables_job(spark: SparkSession, path: str) -> DataFrame:
    """Scan every base table with its declared schema and report conformance."""
    return table_conformance(spark, path)
