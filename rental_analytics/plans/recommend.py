"""Film recommendations from popularity and category affinity.

A candidate is an unseen (film, category) pair in a category the customer
has rented; its weight is the film's all-time rentals divided, as whole
numbers, by the customer's rank of that category.  Each customer gets the
``k`` best by weight, popularity, film_id and category_id.

The customer x catalogue product is never built.  Within one category a
customer's rank is constant, so every customer meets that category's films
in the same order: popularity descending, then film_id.  A customer who has
seen ``w`` films of a category can therefore only be recommended one of its
first ``k + w`` films.  Candidates are generated by joining each (customer,
category) to exactly those positions with an equi-join, which keeps the
candidate set linear in the data and the result exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rental_analytics.functions.ranking import number_rows
from rental_analytics.operators.topk import top_k_per_group
from rental_analytics.plans.lifecycle import category_rental_counts
from rental_analytics.plans.relations import copies, rentals
from rental_analytics.session import checkpointed, work_path
from rental_analytics.sources.storage import create_table_as
from rental_analytics.sources.tables import Tables, load_tables

#: Recommendations kept per customer.
RECOMMENDATIONS = 10


def watched_films(t: Tables) -> DataFrame:
    """Distinct (customer_id, film_id) pairs of current rentals whose copy is
    in inventory."""
    return (
        rentals(t, ["rental_id", "customer_id", "inventory_id"])
        .join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
        .select("customer_id", "film_id")
        .distinct()
    )


def category_affinity(t: Tables) -> DataFrame:
    """Each customer's categories with rental counts and their rank (ties
    share a rank and leave gaps).  The rank window covers one customer's
    categories, at most the size of the category table."""
    counts = category_rental_counts(t).select("customer_id", "category_id", "rentals")
    w = Window.partitionBy("customer_id").orderBy(F.col("rentals").desc())
    return counts.withColumn("rnk", F.rank().over(w).cast("long"))


def film_popularity(t: Tables) -> DataFrame:
    """All-time rentals per film; rentals of missing copies or films count
    under a NULL film_id."""
    per_copy = rentals(t, ["rental_id", "inventory_id"]).groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_copy.join(copies(t).select("inventory_id", "film_id"), "inventory_id", "left")
        .groupBy("film_id")
        .agg(F.sum("n").cast("long").alias("film_rentals"))
    )


def catalogue(t: Tables) -> DataFrame:
    """(film_id, category_id) pairs of existing films."""
    return t.film_category.select("film_id", "category_id").join(t.film.select("film_id"), "film_id")


def _scored(candidates: DataFrame) -> DataFrame:
    return candidates.withColumn("weight", F.expr("film_rentals div rnk"))


def recommendation_scores(t: Tables, customers: DataFrame) -> DataFrame:
    """Weights of every unseen film for the given customers (a frame with a
    customer_id column), in the categories they rented, for films rented by
    someone.  One row per (customer, film, category)."""
    chosen = customers.select("customer_id").distinct().join(t.patron.select("customer_id"), "customer_id", "left_semi")
    affinity = category_affinity(t).join(chosen, "customer_id", "left_semi").filter(F.col("category_id").isNotNull())
    popular = film_popularity(t).filter(F.col("film_id").isNotNull())
    candidates = (
        affinity.select("customer_id", "category_id", "rnk")
        .join(catalogue(t), "category_id")
        .join(popular, "film_id")
        .join(watched_films(t).join(chosen, "customer_id", "left_semi"), ["customer_id", "film_id"], "left_anti")
    )
    return _scored(candidates).select("customer_id", "film_id", "category_id", "film_rentals", "rnk", "weight")


def category_sequences(t: Tables) -> DataFrame:
    """Films of each category that someone rented, numbered by popularity
    descending then film_id: the order every customer sees them in."""
    popular = film_popularity(t).filter(F.col("film_id").isNotNull())
    return number_rows(catalogue(t).join(popular, "film_id"), [F.col("film_rentals").desc(), F.col("film_id")], ["category_id"])


def recommendation_candidates(t: Tables, k: int = RECOMMENDATIONS) -> DataFrame:
    """Every candidate that can reach a customer's top ``k``, with weights."""
    affinity = (
        category_affinity(t)
        .filter(F.col("category_id").isNotNull())
        .join(t.patron.select("customer_id"), "customer_id", "left_semi")
        .select("customer_id", "category_id", "rnk")
    )
    watched = watched_films(t)
    seen_per_category = (
        watched.join(t.film_category.select("film_id", "category_id"), "film_id")
        .groupBy("customer_id", "category_id")
        .agg(F.count(F.lit(1)).alias("seen"))
    )
    reach = affinity.join(seen_per_category, ["customer_id", "category_id"], "left").withColumn(
        "position", F.explode(F.sequence(F.lit(1), F.lit(k) + F.coalesce(F.col("seen"), F.lit(0)).cast("int")))
    )
    candidates = reach.join(category_sequences(t), ["category_id", "position"]).join(
        watched, ["customer_id", "film_id"], "left_anti"
    )
    return _scored(candidates).select("customer_id", "film_id", "category_id", "film_rentals", "rnk", "weight")


def recommended_ids(t: Tables, k: int = RECOMMENDATIONS) -> DataFrame:
    """The film and category ids of up to ``k`` recommendations per customer,
    numbered 1..k."""
    return top_k_per_group(
        recommendation_candidates(t, k),
        ["customer_id"],
        [F.col("weight").desc(), F.col("film_rentals").desc(), F.col("film_id"), F.col("category_id")],
        k,
        position="recommendation",
    )


def recommendation_backtest(t: Tables, cutoff, k: int = RECOMMENDATIONS) -> DataFrame:
    """Recommend from the rentals before ``cutoff`` and count, per position, the
    films that customers who came back rented from then on."""
    columns = ["rental_id", "customer_id", "inventory_id"]
    current = checkpointed(rentals(t, [*columns, "rental_date"]))
    earlier = F.col("rental_date") < F.lit(cutoff).cast("timestamp_ntz")
    later = checkpointed(watched_films(t.replace(current_rental=current.filter(~earlier))))
    judged = recommended_ids(t.replace(current_rental=current.filter(earlier)), k).join(
        later.select("customer_id").distinct(), "customer_id", "left_semi"
    )
    hits = judged.join(later.withColumn("hit", F.lit(True)), ["customer_id", "film_id"], "left")
    counts = hits.groupBy(F.col("recommendation").cast("long").alias("recommendation")).agg(
        F.count(F.lit(1)).alias("recommendations"), F.count("hit").alias("hits")
    )
    return counts.withColumn("hit_rate", F.col("hits") / F.col("recommendations"))


def recommendation_backtest_job(spark: SparkSession, path: str, cutoff: str = "2006-07-01 00:00:00") -> DataFrame:
    """Hit rate per position of recommendations made in the middle of 2006."""
    return recommendation_backtest(load_tables(spark, path), cutoff)


def film_recommendations(t: Tables, k: int = RECOMMENDATIONS) -> DataFrame:
    """Up to ``k`` recommendations per customer, numbered 1..k."""
    labelled = (
        recommended_ids(t, k).join(t.patron.select("customer_id", F.col("email").alias("customer")), "customer_id")
        .join(t.film.select("film_id", F.col("title").alias("film")), "film_id")
        .join(t.category.select("category_id", F.col("name").alias("category")), "category_id", "left")
    )
    return labelled.select(
        "customer_id", "customer", F.col("recommendation").cast("long").alias("recommendation"), "film", "category"
    )


def write_recommendations(df: DataFrame, table: str) -> DataFrame:
    """Store the recommendations only when the table is absent; returns the
    table as stored."""
    return create_table_as(df, table)


def film_recommendations_job(spark: SparkSession, path: str) -> DataFrame:
    """Build the recommendation table in a fresh folder and return it."""
    return write_recommendations(film_recommendations(load_tables(spark, path)), work_path(spark, "film_recommendations"))


def watched_films_job(spark: SparkSession, path: str) -> DataFrame:
    """Distinct customer and film pairs already rented."""
    return watched_films(load_tables(spark, path))


def category_affinity_job(spark: SparkSession, path: str) -> DataFrame:
    """Each customer's categories ranked by rental count."""
    return category_affinity(load_tables(spark, path))


def film_popularity_job(spark: SparkSession, path: str) -> DataFrame:
    """All-time rental count per film."""
    return film_popularity(load_tables(spark, path))


def create_table_as_job(spark: SparkSession, path: str) -> DataFrame:
    """Store film popularity as a table in a fresh folder (written because it
    is absent) and return the stored rows."""
    return create_table_as(film_popularity(load_tables(spark, path)), work_path(spark, "film_popularity_table"))
