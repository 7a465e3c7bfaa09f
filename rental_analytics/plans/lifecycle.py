"""Customer lifecycle: one profile row per customer.

The profile combines four per-customer relations, each already hash
partitioned on customer_id by its last aggregate, so the final left joins
onto the customer table need only that table's own shuffle:

* the activity profile (first and last moments and titles, mean gap, early
  and lifetime revenue) from the rental detail, in one two-level aggregate;
* the value tier, a global percent rank computed from a revenue histogram;
* favourite actors and favourite categories, from rental counts per
  (customer, film) fanned out to the cast or categories only after that
  reduction, so the rental x cast product is never built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rental_analytics.functions.ranking import value_tiers
from rental_analytics.model import LIFECYCLE_INCREMENTAL_SCHEMA, LIFECYCLE_SCHEMA
from rental_analytics.operators import activity
from rental_analytics.operators.topk import top_n_labels
from rental_analytics.plans.relations import copies, payments, rental_detail, rental_payments, rentals
from rental_analytics.session import checkpointed, work_path
from rental_analytics.sources.storage import create_table_as, insert_into
from rental_analytics.sources.tables import Tables, load_tables

#: Days counted as a customer's early period, day 0 being the first rental date.
EARLY_DAYS = 30
#: What the lifecycle reads of a rental.
LIFECYCLE_RENTAL_COLUMNS = ("rental_id", "rental_date", "inventory_id", "customer_id")
#: Number of favourite actors and categories kept per customer.
TOP_FAVOURITES = 3


def film_rental_counts(t: Tables, rental: DataFrame | None = None) -> DataFrame:
    """Rentals per (customer, film) of current rentals; film_id is NULL when
    the copy or its film is missing.  Counted per copy first, so the copy
    join sees one row per (customer, copy).

    A customer's counts are then kept together, no more than there are copies,
    so that what callers work out per customer needs no further shuffle."""
    rental = rental if rental is not None else rentals(t, ["rental_id", "customer_id", "inventory_id"])
    per_copy = rental.groupBy("customer_id", "inventory_id").agg(F.count(F.lit(1)).alias("rentals"))
    with_film = per_copy.join(copies(t).select("inventory_id", "film_id"), "inventory_id", "left")
    return with_film.repartition("customer_id").groupBy("customer_id", "film_id").agg(F.sum("rentals").alias("rentals"))


def actor_rental_counts(t: Tables, rental: DataFrame | None = None) -> DataFrame:
    """Rentals per (customer, actor); a film with no cast, or a missing copy
    or film, counts for a NULL actor."""
    cast = t.film_actor.select("film_id", "actor_id")
    counts = film_rental_counts(t, rental).join(cast, "film_id", "left")
    per_actor = counts.groupBy("customer_id", "actor_id").agg(F.sum("rentals").alias("rentals"))
    names = t.actor.select("actor_id", F.concat("first_name", F.lit(" "), "last_name").alias("actor"))
    return per_actor.join(names, "actor_id", "left")


def category_rental_counts(t: Tables, rental: DataFrame | None = None) -> DataFrame:
    """Rentals per (customer, category); each rental counts once for every
    category of its film, or once for a NULL category."""
    cats = t.film_category.select("film_id", "category_id")
    counts = film_rental_counts(t, rental).join(cats, "film_id", "left")
    per_cat = counts.groupBy("customer_id", "category_id").agg(F.sum("rentals").alias("rentals"))
    names = t.category.select("category_id", F.col("name").alias("category"))
    return per_cat.join(names, "category_id", "left")


def favourite_actors(t: Tables, n: int = TOP_FAVOURITES, rental: DataFrame | None = None) -> DataFrame:
    """Names of the ``n`` actors in most of each customer's rentals."""
    return top_n_labels(actor_rental_counts(t, rental), "customer_id", "actor_id", "actor", "rentals", n, "favourite_actors")


def favourite_categories(t: Tables, n: int = TOP_FAVOURITES, rental: DataFrame | None = None) -> DataFrame:
    """Names of the ``n`` categories of most of each customer's rentals."""
    return top_n_labels(
        category_rental_counts(t, rental), "customer_id", "category_id", "category", "rentals", n, "favourite_categories"
    )


def with_titles(t: Tables, profile: DataFrame) -> DataFrame:
    """The profile with titles instead of copies in ``first_items`` and
    ``last_items``: NULL for a missing copy or film, sorted, NULLs last."""
    sides = ["first_items", "last_items"]

    def marked(side: str) -> Column:
        return F.transform(side, lambda copy: F.struct(F.lit(side).alias("side"), copy.alias("inventory_id")))

    items = profile.select("customer_id", F.explode(F.concat(*map(marked, sides))).alias("i")).select("customer_id", "i.*")
    named = items.join(copies(t).select("inventory_id", "title"), "inventory_id", "left")
    item = F.struct(F.col("title").alias("item"))
    titles = named.groupBy("customer_id").agg(
        *[activity.sorted_items(F.collect_list(F.when(F.col("side") == side, item))).alias(side) for side in sides]
    )
    return profile.drop(*sides).join(titles, "customer_id", "left")


def lifecycle_features(t: Tables, rental: DataFrame | None = None, days: int = EARLY_DAYS, top_n: int = TOP_FAVOURITES):
    """Per rental customer id: the activity profile and both favourites lists.

    ``rental`` restricts the work to some current rentals (for instance the
    whole history of changed customers)."""
    if rental is None:
        rental = rentals(t, LIFECYCLE_RENTAL_COLUMNS)
    # Only a customer's first and last titles are wanted, so copies get their
    # titles after the reduction.
    detail = rental_payments(t, rental.select(*LIFECYCLE_RENTAL_COLUMNS))
    profile = activity.activity_profile(detail, ts="rental_date", item="inventory_id", amount="amount", days=days)
    # The titles and the tier ranking read the profile several times; write it once.
    profile = with_titles(t, create_table_as(profile, work_path(t.spark, "activity_profile")))
    fav_rental = rental.select("rental_id", "customer_id", "inventory_id")
    return profile, favourite_actors(t, top_n, fav_rental), favourite_categories(t, top_n, fav_rental)


def assemble(customers: DataFrame, tiered_profile: DataFrame, actors: DataFrame, categories: DataFrame,
             incremental: bool = False) -> DataFrame:
    """Left-join the per-customer relations onto ``customers`` (customer_id)."""
    last = (
        F.col("last_ts").alias("last_rental_datetime")
        if incremental
        else F.to_date("last_ts").alias("last_rental_date")
    )
    joined = (
        customers.select("customer_id")
        .join(tiered_profile, "customer_id", "left")
        .join(actors, "customer_id", "left")
        .join(categories, "customer_id", "left")
    )
    schema = LIFECYCLE_INCREMENTAL_SCHEMA if incremental else LIFECYCLE_SCHEMA
    out = joined.select(
        "customer_id",
        F.col("early").cast("double").alias("first_30_days_revenue"),
        "customer_value_tier",
        F.col("first_items").alias("first_rental"),
        F.col("last_items").alias("last_rental"),
        last,
        F.col("avg_days").alias("avg_days_between_rentals"),
        F.col("lifetime").cast("double").alias("lifetime_revenue"),
        "favourite_actors",
        "favourite_categories",
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def customer_lifecycle(t: Tables, days: int = EARLY_DAYS, top_n: int = TOP_FAVOURITES, incremental: bool = False) -> DataFrame:
    """One profile row per customer; customers without rentals get NULLs.

    Tiers rank every rental customer id with early revenue, including ids
    missing from the customer table."""
    profile, actors, categories = lifecycle_features(t, None, days, top_n)
    tiered = value_tiers(profile, "early").drop("pr")
    return assemble(t.patron, tiered, actors, categories, incremental)


def write_lifecycle(df: DataFrame, table: str, schema=LIFECYCLE_SCHEMA) -> DataFrame:
    """Insert lifecycle rows into the table keyed by customer_id, casting to
    the declared types; a repeated customer_id fails the whole insert."""
    return insert_into(df, table, schema, ["customer_id"])


def customer_lifecycle_job(spark: SparkSession, path: str) -> DataFrame:
    """Build the lifecycle table in a fresh folder and return it as stored."""
    table = work_path(spark, "customer_lifecycle")
    return write_lifecycle(customer_lifecycle(load_tables(spark, path)), table)


# Stage jobs: each stage of the lifecycle on its own, over the whole tables.


def activity_bounds_job(spark: SparkSession, path: str) -> DataFrame:
    """First and last rental date and timestamp per rental customer id."""
    return activity.activity_bounds(rentals(load_tables(spark, path), ["rental_id", "customer_id", "rental_date"]))


def first_30_day_revenue_job(spark: SparkSession, path: str) -> DataFrame:
    """Revenue of each customer's rentals in days 0 to 29 after the first."""
    return activity.early_revenue(rental_detail(load_tables(spark, path)))


def value_tiers_job(spark: SparkSession, path: str) -> DataFrame:
    """Tier letter per customer from the ascending percent rank of early revenue."""
    early = activity.early_revenue(rental_detail(load_tables(spark, path)))
    return value_tiers(early, "revenue").select("customer_id", "revenue", "pr", "customer_value_tier")


def first_rental_job(spark: SparkSession, path: str) -> DataFrame:
    """Every title rented at each customer's earliest rental timestamp."""
    return activity.first_items(rental_detail(load_tables(spark, path)))


def last_rental_job(spark: SparkSession, path: str) -> DataFrame:
    """Every title rented at each customer's latest rental timestamp."""
    return activity.last_items(rental_detail(load_tables(spark, path)))


def mean_rental_gap_job(spark: SparkSession, path: str) -> DataFrame:
    """Mean time between each customer's distinct rental timestamps."""
    return activity.mean_gap(rentals(load_tables(spark, path), ["rental_id", "customer_id", "rental_date"]))


def lifetime_revenue_job(spark: SparkSession, path: str) -> DataFrame:
    """All revenue of each customer's rentals."""
    return activity.lifetime_revenue(rental_detail(load_tables(spark, path)))


def favourite_actors_job(spark: SparkSession, path: str) -> DataFrame:
    """The three actors appearing in most of each customer's rentals."""
    return favourite_actors(load_tables(spark, path))


def favourite_categories_job(spark: SparkSession, path: str) -> DataFrame:
    """The three categories of most of each customer's rentals."""
    return favourite_categories(load_tables(spark, path))


def lifecycle_as_text(df: DataFrame) -> DataFrame:
    """Lifecycle rows with each array column written as ``{a,"b c"}`` text,
    the form of a declared table whose array columns are text."""
    from rental_analytics.functions.text import array_text
    from rental_analytics.model import LIFECYCLE_TEXT_SCHEMA

    cols = []
    for f in LIFECYCLE_TEXT_SCHEMA.fields:
        source = dict((x.name, x.dataType) for x in df.schema.fields)[f.name]
        value = array_text(f.name) if source.typeName() == "array" else F.col(f.name)
        cols.append(value.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def insert_select_job(spark: SparkSession, path: str) -> DataFrame:
    """Insert the lifecycle rows into an empty declared table with text
    array columns; returns the table afterwards."""
    from rental_analytics.model import LIFECYCLE_TEXT_SCHEMA

    table = work_path(spark, "customer_lifecycle_text")
    rows = lifecycle_as_text(customer_lifecycle(load_tables(spark, path)))
    return insert_into(rows, table, LIFECYCLE_TEXT_SCHEMA, ["customer_id"])


#: Days without a rental, counted back from the feed's last rental date,
#: after which a customer counts as churned.
CHURN_DAYS = 90


def customer_churn(t: Tables, days: int = CHURN_DAYS) -> DataFrame:
    """Customers whose last rental date is more than ``days`` days before the
    last rental date in the whole feed, with the days since their last rental
    and their lifetime revenue (NULL when nothing was paid).

    Payments are summed per rental before meeting the rentals, and one
    aggregate per customer gives both the last date and the revenue.  That
    aggregate is checkpointed once; the feed's last date is a scalar
    subquery over it, so the feed is reduced once and no join is needed."""
    paid = (
        payments(t, ["payment_id", "rental_id", "amount"])
        .groupBy("rental_id")
        .agg(F.sum("amount").alias("amount"))
    )
    per_customer = (
        rentals(t, ["rental_id", "customer_id", "rental_date"])
        .join(paid, "rental_id", "left")
        .groupBy("customer_id")
        .agg(
            F.to_date(F.max("rental_date")).alias("last_rental_date"),
            F.sum("amount").cast("decimal(18,2)").alias("lifetime_revenue"),
        )
    )
    # One row per customer, read by both the scalar and the filter below.
    per_customer = checkpointed(per_customer)
    feed_last = per_customer.agg(F.max("last_rental_date")).scalar()
    since = F.datediff(feed_last, F.col("last_rental_date"))
    return per_customer.filter(F.col("customer_id").isNotNull() & (since > F.lit(days))).select(
        "customer_id", "last_rental_date", since.alias("days_since_last_rental"), "lifetime_revenue"
    )


def customer_churn_job(spark: SparkSession, path: str) -> DataFrame:
    """Customers with no rental in the last 90 days of the feed."""
    return customer_churn(load_tables(spark, path))
