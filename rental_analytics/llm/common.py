"""Helpers the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import rental_analytics.llm
from rental_analytics.session import work_path

# Functions go to the executors whole, so these need no copy of this package.
cloudpickle.register_pickle_by_value(rental_analytics.llm)

#: Blanks between words besides the space: tab to carriage return, nothing else.
BLANKS = r"[\t-\r]"

#: Text bytes a Python task handles at a time, which bounds its memory.
BLOCK_BYTES = 4 << 20

#: The setting for the bytes of a batch that Spark sends to a Python worker.
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back: later steps
    neither recompute it nor lose it with an executor, and joins know its size."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh(df: DataFrame, name: str) -> str:
    """A column name like ``name`` that ``df`` does not use, in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often used."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The runs of characters between blanks; none for a NULL text."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")
    return F.array_remove(F.split(spaced, " "), "")


def widened(df: DataFrame, keep: list[str], new: str) -> StructType:
    """The schema of columns ``keep`` of ``df`` followed by ``new`` ones, as DDL."""
    return StructType(df.select(*keep).schema.fields + StructType.fromDDL(new).fields)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in blocks holding about BLOCK_BYTES (or one row)."""
    for batch in batches:
        rows = max(1, BLOCK_BYTES * batch.num_rows // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def with_blocks(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``function`` over each partition's rows in blocks of about BLOCK_BYTES (or one row).

    Lowers the session's limit for batches sent to Python, 64 MB by default: they
    are held outside Spark's own memory, twice by the JVM and once by the worker."""
    df.sparkSession.conf.set(BATCH_LIMIT, BLOCK_BYTES)
    return df.mapInArrow(lambda batches: function(blocks(batches)), schema)


def map_blocks(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType) -> DataFrame:
    """``function`` over single blocks, as :func:`with_blocks` makes them."""
    return with_blocks(df, lambda parts: map(function, parts), schema)


def int_lists(values: list[np.ndarray]) -> pa.ListArray:
    """Arrays of integers as a column of lists."""
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([*values, np.empty(0, np.int32)]).astype(np.int32))
