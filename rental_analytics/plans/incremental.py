"""Incremental refresh of the lifecycle table.

The stored table is a snapshot table (see ``sources.storage``).  A refresh:

1. reads the newest complete snapshot and takes its high-water mark (the
   latest last rental timestamp) once;
2. finds the changed customers: those with a current rental after the mark,
   those whose rentals or payments differ from the digest recorded with an
   earlier snapshot (late rentals, payments without a new rental, rentals moved
   to another customer), any given explicitly, and customers new to the
   customer table;
3. recomputes the profiles of the changed customers from their whole
   history, reading only their rentals (a semi-join on the fact table);
4. replaces their rows (anti-join plus union) and writes the result as a new
   snapshot, which readers switch to once it is complete.

Tiers are a global ranking, so by default every row is re-tiered from the
stored early revenue; no fact scan is needed for unchanged customers.  Only
customer ids that have rentals but no customer row, which the ranking counts
but the table does not hold, are recomputed along with the changed ones.  The
result then equals a full rebuild.  ``tier_scope="batch"`` instead tiers the
rebuilt customers among themselves and keeps other rows as stored.

Where feeds grow by whole files, ``refresh_from_feeds`` finds the changed
customers in the files that arrived since the last version, without comparing
all rentals and payments with those of the time before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rental_analytics.functions.ranking import value_tiers
from rental_analytics.model import LIFECYCLE_INCREMENTAL_SCHEMA
from rental_analytics.plans.lifecycle import LIFECYCLE_RENTAL_COLUMNS, assemble, customer_lifecycle, lifecycle_features
from rental_analytics.plans.relations import payments, rentals, rentals_where
from rental_analytics.session import checkpointed, work_path
from rental_analytics.sources.changelog import new_rows
from rental_analytics.sources.storage import create_table_as, read_snapshot, version_name, versions, write_snapshot
from rental_analytics.sources.tables import Tables

KEY = "customer_id"
ACTIVITY_SCHEMA = "customer_id bigint, activity bigint"
OUTSIDE_SCHEMA = "customer_id bigint, early decimal(18,2)"


def high_water_mark(previous: DataFrame | None) -> DataFrame:
    """One row: the latest last_rental_datetime of a stored lifecycle table."""
    if previous is None:
        raise ValueError("no previous table")
    return previous.agg(F.max("last_rental_datetime").alias("mark"))


def read_mark(previous: DataFrame | None):
    """The high-water mark as a value, taken once per run; None when the
    table is missing, empty or holds only NULLs."""
    if previous is None:
        return None
    return high_water_mark(previous).first()["mark"]


def changed_customers(rental: DataFrame, mark) -> DataFrame:
    """Distinct customer ids with a current rental strictly after ``mark``.

    ``rental`` holds current rentals.  The mark is a literal, so the filter
    reaches the scan.  A NULL mark selects nothing."""
    if mark is None:
        return rental.sparkSession.createDataFrame([], "customer_id bigint")
    mark_lit = F.lit(mark).cast("timestamp_ntz")
    return rental.filter(F.col("rental_date") > mark_lit).select(KEY).distinct()


def current_rentals_after(t: Tables, mark, columns) -> DataFrame:
    """Current rentals dated after ``mark``, reducing only the rentals that
    have some version after it: the current version of such a rental is one
    of its versions, so nothing is missed, and the date filter reaches the
    Parquet scan instead of the whole feed being reduced."""
    return rentals_where(t, F.col("rental_date") > F.lit(mark).cast("timestamp_ntz"), columns)


def changed_customers_by_arrival(t: Tables, loaded_until) -> DataFrame:
    """Customers touched by anything recorded after ``loaded_until``: rental
    rows updated since (late rentals, returns), and payments made since, by
    payer and by the customer of the paid rental."""
    cutoff = F.lit(loaded_until).cast("timestamp_ntz")
    from_rentals = t.rental.filter(F.col("last_update") > cutoff).select(KEY)
    late_payments = t.payment.filter(F.col("payment_date") > cutoff).select("rental_id", KEY)
    payers = late_payments.select(KEY)
    paid_rentals = late_payments.select("rental_id").distinct().join(
        rentals(t, ["rental_id", "customer_id"]), "rental_id"
    ).select(KEY)
    return from_rentals.unionByName(payers).unionByName(paid_rentals).distinct()


def customer_activity(t: Tables) -> DataFrame:
    """Per customer id with rentals, a digest of its current rentals and their
    payments, whatever their order."""
    paid = payments(t, ["payment_id", "rental_id", "amount"]).groupBy("rental_id").agg(
        F.bit_xor(F.xxhash64("payment_id", "amount")).alias("paid")
    )
    detail = rentals(t, ["rental_id", "rental_date", "inventory_id", KEY]).filter(F.col(KEY).isNotNull())
    return detail.join(paid, "rental_id", "left").groupBy(KEY).agg(
        F.bit_xor(F.xxhash64("rental_id", "rental_date", "inventory_id", "paid")).alias("activity")
    )


def activity_changes(t: Tables, table: str, number: int) -> DataFrame:
    """Customers whose activity differs from what was recorded last before
    version ``number`` of the snapshot table; all of them if nothing was.

    The activity is recorded for that version first, so what arrives while the
    version is built counts as a change next time."""
    folder = f"{table.rstrip('/')}/activity"
    earlier = [n for n in versions(t.spark, folder) if n < number]
    target = f"{folder}/{version_name(number)}"
    customer_activity(t).write.mode("overwrite").parquet(target)
    now = t.spark.read.schema(ACTIVITY_SCHEMA).parquet(target)
    if not earlier:
        return now.select(KEY)
    before = read_snapshot(t.spark, folder, ACTIVITY_SCHEMA, earlier[-1]).withColumnRenamed("activity", "before")
    return now.join(before, KEY, "full").filter(~F.col("activity").eqNullSafe(F.col("before"))).select(KEY)


def drop_keys(previous: DataFrame, changed: DataFrame, key: str = KEY) -> DataFrame:
    """Rows of ``previous`` whose key is not in ``changed``."""
    return previous.join(changed.select(key), key, "left_anti")


def replace_rows(previous: DataFrame, rebuilt: DataFrame, key: str = KEY) -> DataFrame:
    """Delete-then-insert upsert: previous rows without a new version, plus
    every new row.  Applying the same new rows twice changes nothing."""
    return drop_keys(previous, rebuilt, key).unionByName(rebuilt)


def changed_history(t: Tables, changed: DataFrame) -> DataFrame:
    """All current rentals of the changed customers, written once for the
    several relations built from them.

    Only the versions of rentals that name a changed customer are reduced,
    not the whole feed; a rental whose current version names a changed
    customer is among them."""
    ids = changed.select(KEY).distinct()
    if t.overrides.get("current_rental") is None:
        touched = t.rental.join(ids, KEY, "left_semi").select("rental_id").distinct()
        t = t.replace(rental=t.rental.join(touched, "rental_id", "left_semi"))
    history = rentals(t, LIFECYCLE_RENTAL_COLUMNS).join(ids, KEY, "left_semi")
    return create_table_as(history, work_path(t.spark, "changed_history"))


def rebuild_customers(t: Tables, changed: DataFrame, tier_among_changed: bool = True):
    """Profiles of the changed customers found in the customer table, from
    their whole history.

    Returns (rows, profile): the lifecycle rows, tiered among the changed
    customers with early revenue when ``tier_among_changed``, and the raw
    profile of every changed id (customer row or not)."""
    # The changed ids feed several joins; write them once.
    changed = checkpointed(changed.select(KEY))
    profile, actors, categories = lifecycle_features(t, changed_history(t, changed))
    if tier_among_changed:
        tiered = value_tiers(profile, "early").drop("pr")
    else:
        tiered = profile.withColumn("customer_value_tier", F.lit(None).cast("string"))
    customers = t.patron.select(KEY).join(changed.select(KEY), KEY, "left_semi")
    return assemble(customers, tiered, actors, categories, incremental=True), profile


def rental_customers_without_row(t: Tables) -> DataFrame:
    """Customer ids that rent but have no customer row.  They count in the
    tier ranking although the table holds no row for them."""
    return t.rental.select(KEY).distinct().join(t.patron.select(KEY), KEY, "left_anti")


def retier(rows: DataFrame, extra_revenue: DataFrame | None = None) -> DataFrame:
    """Re-rank every row's stored early revenue globally.

    ``extra_revenue`` (customer_id, early) adds ids that rank but are not in
    ``rows``.  Rows without rentals keep a NULL tier; rows with rentals but no
    early revenue get the lowest tier."""
    has_rentals = F.col("last_rental_datetime").isNotNull()
    population = rows.withColumn("_early", F.when(has_rentals, F.col("first_30_days_revenue").cast("decimal(18,2)")))
    population = population.withColumn("_member", F.lit(True))
    if extra_revenue is not None:
        extra = extra_revenue.select(KEY, F.col("early").alias("_early")).withColumn("_member", F.lit(False))
        population = population.unionByName(extra, allowMissingColumns=True)
    tiered = value_tiers(population, "_early", tier="_tier")
    out = tiered.filter(F.col("_member")).withColumn(
        "customer_value_tier", F.when(has_rentals, F.col("_tier"))
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in LIFECYCLE_INCREMENTAL_SCHEMA.fields])


def refresh(t: Tables, previous: DataFrame | None, tier_scope: str = "all",
            extra_changed: DataFrame | None = None) -> DataFrame:
    """The refreshed lifecycle rows (lazy); see the module notes."""
    if tier_scope not in ("all", "batch"):
        raise ValueError("tier_scope must be 'all' or 'batch'")
    mark = read_mark(previous)
    if previous is None or mark is None:
        return customer_lifecycle(t, incremental=True)
    recent = current_rentals_after(t, mark, ["rental_id", "rental_date", "customer_id"])
    changed = changed_customers(recent, mark)
    if tier_scope == "batch":
        # The changed ids feed several joins; write them once.
        changed = checkpointed(changed)
        rebuilt, _ = rebuild_customers(t, changed, tier_among_changed=True)
        # Changed customers who have left the customer table lose their row.
        return replace_rows(drop_keys(previous, changed), rebuilt)
    if extra_changed is not None:
        changed = changed.unionByName(extra_changed.select(KEY))
    new_customers = t.patron.select(KEY).join(previous.select(KEY), KEY, "left_anti")
    orphans = rental_customers_without_row(t)
    # The rebuild set (customer ids only) feeds several joins; write it once.
    rebuild_set = checkpointed(changed.unionByName(new_customers).unionByName(orphans).distinct())
    rebuilt, profile = rebuild_customers(t, rebuild_set, tier_among_changed=False)
    kept = drop_keys(previous.join(t.patron.select(KEY), KEY, "left_semi"), rebuild_set)
    orphan_revenue = profile.join(orphans, KEY, "left_semi").select(KEY, "early")
    return retier(kept.unionByName(rebuilt), orphan_revenue)


def refresh_lifecycle(t: Tables, table: str, tier_scope: str = "all",
                      extra_changed: DataFrame | None = None) -> DataFrame:
    """Refresh the snapshot table at ``table`` and return the new snapshot.

    With no complete snapshot the table is built in full.  Refreshing again
    with no new rows writes an equal snapshot.  With ``tier_scope="all"``,
    late rentals and payments without a new rental are noticed too."""
    spark = t.spark
    found = versions(spark, table)
    number = found[-1] + 1 if found else 1
    previous = read_snapshot(spark, table, LIFECYCLE_INCREMENTAL_SCHEMA, number - 1)
    if tier_scope == "all":
        differing = activity_changes(t, table, number)
        extra_changed = differing if extra_changed is None else differing.unionByName(extra_changed.select(KEY))
    rows = refresh(t, previous, tier_scope, extra_changed)
    path = write_snapshot(rows, table, number)
    return spark.read.schema(LIFECYCLE_INCREMENTAL_SCHEMA).parquet(path)


def customers_of_new_rows(history: DataFrame, new_rentals: DataFrame, new_payments: DataFrame) -> DataFrame:
    """Customers whose rentals or payments the new feed rows touch.  ``history``
    names the customers each rental has had, so one it moved from is included."""
    touched = new_rentals.select("rental_id").unionByName(new_payments.select("rental_id")).distinct()
    return history.select("rental_id", KEY).join(touched, "rental_id", "left_semi").select(KEY).distinct()


def write_refreshed(t: Tables, table: str, number: int, changed: DataFrame) -> DataFrame:
    """Write version ``number`` of the lifecycle table at ``table``: the version
    before it with the ``changed`` customers built anew.

    Nothing else of the feeds is read.  Customers that rent but have no customer
    row count in the tier ranking, so their early revenue is kept beside the
    table.  Without an earlier version every customer is built.
    """
    spark, customers = t.spark, t.patron.select(KEY)
    previous = read_snapshot(spark, table, LIFECYCLE_INCREMENTAL_SCHEMA, number - 1)
    outside = read_snapshot(spark, f"{table}/outside", OUTSIDE_SCHEMA, number - 1)
    whole = previous is None or outside is None
    if whole:
        history, built = None, customers
    else:
        arrived = drop_keys(customers, previous)
        rebuilt = checkpointed(changed.select(KEY).unionByName(arrived).filter(F.col(KEY).isNotNull()).distinct())
        history, built = changed_history(t, rebuilt), customers.join(rebuilt, KEY, "left_semi")
    profile, actors, categories = lifecycle_features(t, history)
    profile = checkpointed(profile)
    untiered = profile.withColumn("customer_value_tier", F.lit(None).cast("string"))
    rows = assemble(built, untiered, actors, categories, incremental=True)
    ranked = drop_keys(profile, customers).select(KEY, "early")
    if not whole:
        kept = drop_keys(previous, rebuilt)
        gone = drop_keys(kept, customers).filter(F.col("last_rental_datetime").isNotNull())
        ranked = ranked.unionByName(drop_keys(drop_keys(outside, rebuilt), customers)).unionByName(
            gone.select(KEY, F.col("first_30_days_revenue").cast("decimal(18,2)").alias("early"))
        )
        rows = rows.unionByName(kept.join(customers, KEY, "left_semi"))
    path = f"{table}/outside/{version_name(number)}"
    ranked.write.mode("overwrite").parquet(path)
    written = write_snapshot(retier(rows, spark.read.schema(OUTSIDE_SCHEMA).parquet(path)), table, number)
    return spark.read.schema(LIFECYCLE_INCREMENTAL_SCHEMA).parquet(written)


def refresh_from_feeds(t: Tables, table: str) -> DataFrame:
    """Refresh the lifecycle table at ``table`` with the rental and payment files
    that arrived since its last version, and return it.

    For feeds that grow by whole files: late rentals, returns, payments and moved
    rentals are found in the new files alone.  The result equals a full build."""
    found = versions(t.spark, table)
    number = found[-1] + 1 if found else 1
    new = [new_rows(t, feed, f"{table}/{feed}_files", number) for feed in ("rental", "payment")]
    return write_refreshed(t, table, number, customers_of_new_rows(t.rental, *new))


def lifecycle_incremental_full(t: Tables) -> DataFrame:
    """The full build of the incremental table's rows."""
    return customer_lifecycle(t, incremental=True)


def tables_before(t: Tables, cutoff) -> Tables:
    """The bundle as a lifecycle build would have found it before ``cutoff``:
    current rentals dated before it, with the columns that the build reads,
    written once for its several uses.  Payments count through their rental,
    so those of later rentals have no effect and are left in."""
    cut = F.lit(cutoff).cast("timestamp_ntz")
    earlier = rentals(t, LIFECYCLE_RENTAL_COLUMNS).filter(F.col("rental_date") < cut)
    earlier = create_table_as(earlier, work_path(t.spark, "earlier_rentals"))
    return t.replace(current_rental=earlier, rental=earlier)


def changed_customers_by_arrival_job(spark: SparkSession, path: str, loaded_until) -> DataFrame:
    """Customers touched by anything recorded after ``loaded_until``."""
    from rental_analytics.sources.tables import load_tables

    return changed_customers_by_arrival(load_tables(spark, path), loaded_until)

