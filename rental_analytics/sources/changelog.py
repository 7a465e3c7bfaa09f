"""A log of the feed files already read, so that the next run reads new ones only.

Feeds grow by whole files that never change.  The log keeps the list of files
that each version of a result was built from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rental_analytics.model import SCHEMAS
from rental_analytics.sources.storage import version_name, versions
from rental_analytics.sources.tables import Tables


def new_rows(t: Tables, feed: str, log: str, number: int) -> DataFrame:
    """Rows of table ``feed`` from files that version ``number - 1`` had not read.

    The files of version ``number`` are recorded under ``log`` first.  A run that
    fails and starts again with the same number finds the same files, and any
    that came since.  Without an earlier record, every file is new.
    """
    spark = t.spark
    files = sorted(getattr(t, feed).inputFiles())
    earlier = []
    if number - 1 in versions(spark, log):
        earlier = [row.file for row in spark.read.parquet(f"{log}/{version_name(number - 1)}").collect()]
    spark.createDataFrame([(file,) for file in files], "file string").coalesce(1).write.mode("overwrite").parquet(f"{log}/{version_name(number)}")
    new = sorted(set(files) - set(earlier))
    return spark.read.schema(SCHEMAS[feed]).parquet(*new) if new else spark.createDataFrame([], SCHEMAS[feed])
