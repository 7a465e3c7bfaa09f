"""Tab-separated dump files: bulk export and distributed ingest.

The format is PostgreSQL's COPY text format: one line per row ending in
CRLF, fields in column order split by tabs, ``\\N`` for NULL, backslash
escapes for tab, newline, carriage return and backslash, ``t``/``f``
booleans, bytes as ``\\x`` plus hex, arrays as ``{a,"b c"}``, and a closing
``\\.`` line followed by blank lines.

Both directions are plain DataFrame jobs: each line is parsed or formatted
by built-in string functions, so files are split across tasks and no row
passes through Python.  The CSV reader is not used because it would turn
``t`` and empty strings into NULL and the end marker into a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rental_analytics.functions.text import array_text, parse_array_text
from rental_analytics.model import DUMP_SCHEMAS, SCHEMAS

NULL_TOKEN = "\\N"
END_MARKER = "\\."
LINE_END = "\r\n"


def _escape(text: Column) -> Column:
    """Backslash, tab, newline and carriage return as escape sequences."""
    out = F.regexp_replace(text, r"\\", r"\\\\")
    out = F.regexp_replace(out, "\t", r"\\t")
    out = F.regexp_replace(out, "\n", r"\\n")
    return F.regexp_replace(out, "\r", r"\\r")


def _unescape(raw: Column) -> Column:
    """Undo ``_escape`` in one pass: split at escaped backslashes, decode the
    other escapes in each piece, and join the pieces with a backslash."""
    pieces = F.split(raw, r"\\\\", -1)

    def decode(piece: Column) -> Column:
        out = F.regexp_replace(piece, r"\\t", "\t")
        out = F.regexp_replace(out, r"\\n", "\n")
        return F.regexp_replace(out, r"\\r", "\r")

    return F.array_join(F.transform(pieces, decode), "\\")


def _format_field(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.BooleanType):
        text = F.when(col, F.lit("t")).otherwise(F.lit("f"))
    elif isinstance(dtype, T.BinaryType):
        text = F.concat(F.lit("\\x"), F.lower(F.hex(col)))
    elif isinstance(dtype, T.ArrayType):
        text = array_text(col)
    else:
        text = col.cast("string")
    return F.when(col.isNull(), F.lit(NULL_TOKEN)).otherwise(_escape(text))


def dump_lines(df: DataFrame) -> DataFrame:
    """Rows as dump lines (column ``value``), followed by the end marker."""
    fields = [_format_field(F.col(f.name), f.dataType) for f in df.schema.fields]
    lines = df.select(F.concat_ws("\t", *fields).alias("value"))
    # The marker rows form the last partition, so they close the last file.
    end = df.sparkSession.createDataFrame([(END_MARKER,), ("",), ("",)], "value string").coalesce(1)
    return lines.unionByName(end)


def write_dump(df: DataFrame, path: str) -> None:
    """Export ``df`` as dump files under a new ``path`` (one file per partition)."""
    dump_lines(df).write.option("lineSep", LINE_END).text(path)


def _parse_field(raw: Column, dtype: T.DataType) -> Column:
    text = _unescape(raw)
    if isinstance(dtype, T.BooleanType):
        value = F.when(text == F.lit("t"), F.lit(True)).when(text == F.lit("f"), F.lit(False))
    elif isinstance(dtype, T.BinaryType):
        value = F.unhex(F.regexp_replace(text, r"^\\x", ""))
    elif isinstance(dtype, T.ArrayType):
        value = parse_array_text(text).cast(dtype)
    elif isinstance(dtype, T.StringType):
        value = text
    else:
        value = text.cast(dtype)
    return F.when(raw == F.lit(NULL_TOKEN), F.lit(None).cast(dtype)).otherwise(value)


def read_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """The address table from the dump files ``address``, ``city`` and
    ``country`` under ``folder``; an unknown city or country gives NULLs."""
    address, city, country = (read_dump(spark, f"{folder}/{name}", DUMP_SCHEMAS[name]) for name in ("address", "city", "country"))
    named = address.join(city.drop("last_update"), "city_id", "left").join(country.drop("last_update"), "country_id", "left")
    return named.select(*SCHEMAS["address"].fieldNames())


def read_languages(spark: SparkSession, path: str) -> DataFrame:
    """Languages from a dump file, without the blanks that pad their names."""
    return read_dump(spark, path, DUMP_SCHEMAS["language"]).withColumn("name", F.rtrim("name"))


def read_dump(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load dump files under ``path`` as a typed table.

    An empty field is an empty string; the end marker and blank lines give
    no row."""
    lines = spark.read.text(path).filter((F.col("value") != F.lit(END_MARKER)) & (F.col("value") != F.lit("")))
    fields = lines.select(F.split(F.col("value"), "\t", -1).alias("f"))
    return fields.select(
        *[_parse_field(F.col("f")[i], f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    )
