"""Reporting views: catalogue listings, directories and sales summaries.

Sales views aggregate payments down to one row per copy (or store) before
any dimension is joined, so the fan-out to categories touches aggregates,
not payments.  Listings aggregate the small catalogue tables per film or
actor.  ``register_views`` exposes the base tables and these views to SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rental_analytics.functions.text import group_concat, person_name
from rental_analytics.model import TABLE_NAMES
from rental_analytics.plans.relations import payments, rentals
from rental_analytics.sources.tables import Tables, load_tables


def actor_info(t: Tables) -> DataFrame:
    """Per actor: ``Category: title, title`` entries (titles in byte order,
    repeats kept), distinct entries in byte order joined by ', '.  NULL for an
    actor whose films have no category."""
    titled = t.film_actor.select("actor_id", "film_id").join(t.film.select("film_id", "title"), "film_id")
    per_category = (
        titled.join(t.film_category.select("film_id", "category_id"), "film_id")
        .join(t.category.select("category_id", "name"), "category_id")
        .groupBy("actor_id", "category_id", "name")
        .agg(group_concat("title").alias("titles"))
        .select("actor_id", F.concat("name", F.lit(": "), "titles").alias("entry"))
    )
    info = per_category.groupBy("actor_id").agg(group_concat("entry", distinct=True).alias("film_info"))
    return t.actor.select("actor_id", "first_name", "last_name").join(info, "actor_id", "left")


def actor_info_job(spark: SparkSession, path: str) -> DataFrame:
    """Film titles of every actor grouped by category."""
    return actor_info(load_tables(spark, path))


def customer_list(t: Tables) -> DataFrame:
    """Customer directory with address, city and country."""
    a = t.address
    return t.patron.join(a, "address_id").select(
        F.col("customer_id").alias("id"),
        person_name("first_name", "last_name").alias("name"),
        "address",
        F.col("postal_code").alias("zip code"),
        "phone",
        "city",
        "country",
        F.when(F.col("activebool"), F.lit("active")).otherwise(F.lit("")).alias("notes"),
        F.col("store_id").alias("sid"),
    )


def customer_list_job(spark: SparkSession, path: str) -> DataFrame:
    """The customer directory."""
    return customer_list(load_tables(spark, path))


def staff_list(t: Tables) -> DataFrame:
    """Staff directory with address, city and country."""
    return t.staff.join(t.address, "address_id").select(
        F.col("staff_id").alias("id"),
        person_name("first_name", "last_name").alias("name"),
        "address",
        F.col("postal_code").alias("zip code"),
        "phone",
        "city",
        "country",
        F.col("store_id").alias("sid"),
    )


def staff_list_job(spark: SparkSession, path: str) -> DataFrame:
    """The staff directory."""
    return staff_list(load_tables(spark, path))


def film_list(t: Tables, proper_case: bool = False) -> DataFrame:
    """One row per (film, category) of films with a category and at least one
    listed actor; the cast as one text in byte order.  With ``proper_case``
    names are written capitalised and without a space between the parts."""
    cast = (
        t.film_actor.select("actor_id", "film_id")
        .join(t.actor.select("actor_id", "first_name", "last_name"), "actor_id")
        .withColumn("actor", person_name("first_name", "last_name", proper_case))
        .groupBy("film_id")
        .agg(group_concat("actor").alias("actors"))
    )
    cats = t.film_category.select("film_id", "category_id").join(
        t.category.select("category_id", F.col("name").alias("category")), "category_id"
    )
    films = t.film.select("film_id", "title", "description", "rental_rate", "length", "rating")
    return (
        films.join(cats, "film_id")
        .join(cast, "film_id")
        .select(
            F.col("film_id").alias("fid"),
            "title",
            "description",
            "category",
            F.col("rental_rate").alias("price"),
            "length",
            "rating",
            "actors",
        )
    )


def film_list_job(spark: SparkSession, path: str) -> DataFrame:
    """Films with category, price, length, rating and cast."""
    return film_list(load_tables(spark, path))


def film_list_proper_case_job(spark: SparkSession, path: str) -> DataFrame:
    """The film list with capitalised actor names."""
    return film_list(load_tables(spark, path), proper_case=True)


def payments_per_copy(t: Tables) -> DataFrame:
    """Payments summed per rented copy, through the current rental row."""
    paid = payments(t, ["rental_id", "payment_id", "amount"]).join(rentals(t, ["rental_id", "inventory_id"]), "rental_id")
    return paid.groupBy("inventory_id").agg(F.sum("amount").alias("amount"))


def sales_by_film_category(t: Tables) -> DataFrame:
    """Total payments per category name, largest first; a film in two
    categories counts in both."""
    per_film = (
        payments_per_copy(t)
        .join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(t.film.select("film_id"), "film_id")
        .groupBy("film_id")
        .agg(F.sum("amount").alias("amount"))
    )
    return (
        per_film.join(t.film_category.select("film_id", "category_id"), "film_id")
        .join(t.category.select("category_id", F.col("name").alias("category")), "category_id")
        .groupBy("category")
        .agg(F.sum("amount").cast("decimal(18,2)").alias("total_sales"))
        .orderBy(F.col("total_sales").desc_nulls_last())
    )


def sales_by_film_category_job(spark: SparkSession, path: str) -> DataFrame:
    """Total payments per film category."""
    return sales_by_film_category(load_tables(spark, path))


def sales_by_store(t: Tables) -> DataFrame:
    """Total payments per store owning the rented copy, labelled
    ``city,country`` with the manager's name, ordered by country and city."""
    per_store = (
        payments_per_copy(t)
        .join(t.inventory.select("inventory_id", "store_id"), "inventory_id")
        .groupBy("store_id")
        .agg(F.sum("amount").alias("amount"))
    )
    stores = (
        t.store.select("store_id", "manager_staff_id", "address_id")
        .join(t.address.select("address_id", "city", "country"), "address_id")
        .join(
            t.staff.select(
                F.col("staff_id").alias("manager_staff_id"), person_name("first_name", "last_name").alias("manager")
            ),
            "manager_staff_id",
        )
    )
    return (
        per_store.join(stores, "store_id")
        .orderBy(F.col("country").asc_nulls_last(), F.col("city").asc_nulls_last())
        .select(
            F.concat("city", F.lit(","), "country").alias("store"),
            "manager",
            F.col("amount").cast("decimal(18,2)").alias("total_sales"),
        )
    )


def sales_by_store_job(spark: SparkSession, path: str) -> DataFrame:
    """Total payments per store."""
    return sales_by_store(load_tables(spark, path))


#: Reporting views by the names SQL users know them by.
VIEW_BUILDERS = {
    "actor_info": actor_info,
    "customer_list": customer_list,
    "film_list": film_list,
    "nicer_but_slower_film_list": lambda t: film_list(t, proper_case=True),
    "sales_by_film_category": sales_by_film_category,
    "sales_by_store": sales_by_store,
    "staff_list": staff_list,
}


def register_views(t: Tables) -> list[str]:
    """Register every base table and reporting view as a temporary view;
    returns the names.  The customer table is also reachable as
    ``customer``."""
    names = []
    for name in TABLE_NAMES:
        getattr(t, name).createOrReplaceTempView(name)
        names.append(name)
    t.patron.createOrReplaceTempView("customer")
    names.append("customer")
    for name, build in VIEW_BUILDERS.items():
        build(t).createOrReplaceTempView(name)
        names.append(name)
    return names


def sql_views_job(spark: SparkSession, path: str) -> DataFrame:
    """Register the tables and views, then count each view's rows through
    SQL, by name."""
    names = register_views(load_tables(spark, path))
    query = " UNION ALL ".join(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM `{n}`" for n in names)
    return spark.sql(query)


def store_monthly_revenue(t: Tables) -> DataFrame:
    """Payments per store owning the rented copy and calendar month of the
    payment: count and exact total.  Payments are summed per copy and month
    first, so the store join sees one row per copy and month."""
    paid = payments(t, ["rental_id", "payment_id", "amount", "payment_date"]).join(
        rentals(t, ["rental_id", "inventory_id"]), "rental_id"
    )
    per_copy = paid.groupBy("inventory_id", F.date_format("payment_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount")
    )
    return (
        per_copy.join(t.inventory.select("inventory_id", "store_id"), "inventory_id")
        .groupBy("store_id", "month")
        .agg(F.sum("payments").alias("payments"), F.sum("amount").cast("decimal(18,2)").alias("total_sales"))
    )


def store_monthly_revenue_job(spark: SparkSession, path: str) -> DataFrame:
    """Monthly payments per store."""
    return store_monthly_revenue(load_tables(spark, path))
