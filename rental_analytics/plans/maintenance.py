"""Table maintenance and data quality, as batch jobs over whole tables.

What a database enforces row by row on write (keys, foreign keys, domains,
defaults, update stamps, cascades, restricted deletes, sequences) is here a
set of DataFrame operations applied to a batch, each a scan plus at most one
aggregate or join per rule.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rental_analytics.functions.ranking import number_rows
from rental_analytics.model import (
    COLUMN_DEFAULTS,
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    RATINGS,
    RELEASE_YEAR_RANGE,
    SCHEMAS,
    TABLE_NAMES,
    TEXT_LIMIT_TABLES,
    TEXT_LIMITS,
    UNIQUE_KEYS,
)
from rental_analytics.sources.feeds import unique_payments
from rental_analytics.sources.tables import Tables, load_tables


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


# Keys.


def duplicate_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with their row counts.  Rows
    with a NULL key part never clash (NULL never equals NULL)."""
    cols = list(cols)
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    present = df.select(*cols).filter(complete)
    return present.groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count")).filter(F.col("row_count") > 1)


def key_text(cols: Sequence[str]) -> Column:
    """Key values as text joined by '|'; timestamps read yyyy-MM-dd HH:mm:ss
    with a fraction only when it is nonzero."""
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def check_unique(t: Tables) -> DataFrame:
    """Breaches of every primary key and unique index in the stored tables."""
    frames = []
    for table in TABLE_NAMES:
        keys = [PRIMARY_KEYS[table], *UNIQUE_KEYS.get(table, ())]
        for cols in keys:
            frames.append(
                duplicate_keys(getattr(t, table), cols).select(
                    F.lit(table).alias("table_name"),
                    F.lit(",".join(cols)).alias("key_columns"),
                    key_text(cols).alias("key_value"),
                    "row_count",
                )
            )
    return _union_all(frames)


def check_unique_job(spark: SparkSession, path: str) -> DataFrame:
    """Primary key and unique index breaches."""
    return check_unique(load_tables(spark, path))


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Values of ``child.column`` with no parent row, with child row counts.
    The child is reduced to its distinct values before the anti-join."""
    values = child.select(F.col(column).alias("value")).filter(F.col("value").isNotNull())
    counts = values.groupBy("value").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.join(parent.select(F.col(parent_column).alias("value")), "value", "left_anti")


def check_foreign_keys(t: Tables) -> DataFrame:
    """Child rows whose foreign key value has no parent row, per key."""
    frames = [
        orphan_rows(getattr(t, child), col, getattr(t, parent), parent_col).select(
            F.lit(child).alias("child_table"),
            F.lit(col).alias("fk_column"),
            F.lit(parent).alias("parent_table"),
            F.col("value").cast("long").alias("value"),
            "row_count",
        )
        for child, col, parent, parent_col in FOREIGN_KEYS
    ]
    return _union_all(frames)


def check_foreign_keys_job(spark: SparkSession, path: str) -> DataFrame:
    """Foreign key breaches."""
    return check_foreign_keys(load_tables(spark, path))


# Domains.


def domain_rules(table: str) -> list[tuple[str, Callable[[], Column]]]:
    """(rule name, breach condition) pairs of a table."""
    rules: list[tuple[str, Callable[[], Column]]] = []
    if table == "payment":
        rules.append(("amount:not_null", lambda: F.col("amount").isNull()))
    if table == "film":
        allowed = [F.lit(r) for r in RATINGS]
        rules.append(("rating:enum", lambda: F.col("rating").isNotNull() & ~F.col("rating").isin(*allowed)))
        lo, hi = RELEASE_YEAR_RANGE
        rules.append(
            ("release_year:range", lambda: F.col("release_year").isNotNull() & ~F.col("release_year").between(lo, hi))
        )
    for col in TEXT_LIMIT_TABLES.get(table, ()):
        limit = TEXT_LIMITS[col]
        rules.append((f"{col}:length", lambda col=col, limit=limit: F.length(col) > F.lit(limit)))
    return rules


def invalid_rows(df: DataFrame, table: str) -> DataFrame:
    """One row per offending row: its id and the broken rule names, ascending,
    found in a single pass."""
    rules = domain_rules(table)
    id_col = SCHEMAS[table].fields[0].name
    failed = F.filter(
        F.array(*[F.when(cond(), F.lit(name)) for name, cond in sorted(rules)]), lambda x: x.isNotNull()
    )
    return (
        df.select(F.col(id_col).alias("id"), failed.alias("failed"))
        .filter(F.size("failed") > 0)
        .select(F.lit(table).alias("table_name"), F.col("id").cast("long").alias("id"), "failed")
    )


#: Tables with domain rules.
DOMAIN_TABLES = ("film", "patron", "address", "staff", "actor", "category", "payment")


def check_domains(t: Tables) -> DataFrame:
    """Rows breaking NOT NULL, rating, release year and length rules."""
    frames = []
    for table in DOMAIN_TABLES:
        df = unique_payments(t.payment) if table == "payment" else getattr(t, table)
        frames.append(invalid_rows(df, table))
    return _union_all(frames)


def check_domains_job(spark: SparkSession, path: str) -> DataFrame:
    """Domain rule breaches per row."""
    return check_domains(load_tables(spark, path))


# Ids, defaults, updates, cascades and deletes.


def assign_ids(new: DataFrame, start_after: Column, order_cols: Sequence[str], id_col: str = "new_id") -> DataFrame:
    """Give ``new`` rows consecutive ids start_after + 1, + 2, ... in the order
    of ``order_cols`` (which must be unique)."""
    numbered = number_rows(new, order_cols, out="_place")
    return numbered.withColumn(id_col, start_after.cast("long") + F.col("_place")).drop("_place")


def apply_defaults(df: DataFrame, table: str, now, keep: Sequence[str] = ()) -> DataFrame:
    """Full rows of ``table``, after the columns to ``keep`` besides: omitted
    columns take their declared default (``last_update`` and ``create_date``
    take ``now``) or NULL; given columns, NULLs included, stay as they are."""
    schema = SCHEMAS[table]
    defaults = COLUMN_DEFAULTS.get(table, {})
    cols = [F.col(c) for c in keep]
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in ("last_update", "create_date"):
            cols.append(F.lit(now).cast(f.dataType).alias(f.name))
        elif f.name in defaults:
            cols.append(F.lit(defaults[f.name]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def apply_updates(df: DataFrame, updates: DataFrame, key: Sequence[str], now, stamp: str = "last_update") -> DataFrame:
    """Set the columns given in ``updates`` (key plus new values) on the
    matching rows of ``df`` and stamp those rows with ``now``; other rows are
    unchanged."""
    key = list(key)
    changed = [c for c in updates.columns if c not in key]
    renamed = updates.select(*key, *[F.col(c).alias(f"_new_{c}") for c in changed]).withColumn("_matched", F.lit(True))
    joined = df.join(renamed, key, "left")
    matched = F.col("_matched").isNotNull()
    out = []
    for f in df.schema.fields:
        if f.name in changed:
            out.append(F.when(matched, F.col(f"_new_{f.name}")).otherwise(F.col(f.name)).cast(f.dataType).alias(f.name))
        elif f.name == stamp:
            out.append(F.when(matched, F.lit(now).cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return joined.select(*out)


def remap_column(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace ``column`` values found in ``mapping`` (old, new); others stay."""
    m = mapping.select(F.col("old").alias(column), F.col("new").alias("_new"))
    return df.join(m, column, "left").select(
        *[F.coalesce(F.col("_new"), F.col(c)).alias(c) if c == column else F.col(c) for c in df.columns]
    )


def remap_keys(t: Tables, table: str, mapping: DataFrame) -> dict[str, DataFrame]:
    """Carry a key change of ``table`` into it and every child table that
    references it; returns the updated tables by name."""
    key = PRIMARY_KEYS[table][0]
    out = {table: remap_column(getattr(t, table), key, mapping)}
    for child, col, parent, parent_col in FOREIGN_KEYS:
        if parent == table and parent_col == key:
            base = out.get(child, getattr(t, child))
            out[child] = remap_column(base, col, mapping)
    return out


def restricted_delete(t: Tables, table: str, request: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete the requested keys of ``table`` unless a child table still
    references them.

    Returns (report, remaining): one report row per requested key with
    ``blocked`` and ``referenced_by`` (referencing tables, ascending), and the
    table without the deleted rows."""
    key = PRIMARY_KEYS[table][0]
    requested = request.select(key).distinct()
    refs = []
    for child, col, parent, parent_col in FOREIGN_KEYS:
        if parent == table and parent_col == key:
            refs.append(
                requested.join(getattr(t, child).select(F.col(col).alias(key)), key, "left_semi").withColumn(
                    "_child", F.lit(child)
                )
            )
    referenced = _union_all(refs).groupBy(key).agg(F.array_sort(F.collect_set("_child")).alias("referenced_by"))
    report = requested.join(referenced, key, "left").select(
        key,
        F.col("referenced_by").isNotNull().alias("blocked"),
        F.coalesce(F.col("referenced_by"), F.array().cast("array<string>")).alias("referenced_by"),
    )
    deleted = report.filter(~F.col("blocked")).select(key)
    remaining = getattr(t, table).join(deleted, key, "left_anti")
    return report, remaining


# Search tokens.

#: A word: a maximal run of Unicode letters or decimal digits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def search_tokens(film: DataFrame, stop_words: Sequence[str] = ()) -> DataFrame:
    """(film_id, token, positions): lower-cased words of title then
    description, numbered from 1 across both, without stemming.  Tokens in
    ``stop_words`` are left out."""
    text = F.concat_ws(" ", F.col("title"), F.col("description"))
    words = film.select("film_id", F.posexplode(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)).alias("pos", "word"))
    tokens = words.select("film_id", F.lower("word").alias("token"), (F.col("pos") + 1).cast("int").alias("position"))
    if stop_words:
        tokens = tokens.filter(~F.col("token").isin(*[F.lit(w) for w in stop_words]))
    return tokens.groupBy("film_id", "token").agg(F.array_sort(F.collect_list("position")).alias("positions"))


def search_tokens_job(spark: SparkSession, path: str) -> DataFrame:
    """Search tokens with positions of every film."""
    return search_tokens(load_tables(spark, path).film)


def with_search_tokens(film: DataFrame) -> DataFrame:
    """Film rows with a ``fulltext`` array of (token, positions) structs."""
    tokens = search_tokens(film).groupBy("film_id").agg(
        F.array_sort(F.collect_list(F.struct("token", "positions"))).alias("fulltext")
    )
    return film.join(tokens, "film_id", "left")

