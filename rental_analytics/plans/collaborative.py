"""Recommendations from other customers' choices: an implicit-feedback
matrix factorisation (Spark ML's alternating least squares) over rental
counts.

ALS learns a factor vector per customer and per film from the (customer,
film, rentals) triples; a film's score for a customer is the dot product.
Spark trains it in blocks of customers and films.  Recommending scores every
film for every customer, block by block, and keeps each customer's best.

Unseen films only: the model's top ``k + s`` films of a customer who has seen
``s`` films always hold ``k`` unseen ones (when that many exist).  Customers
are grouped by a power-of-four bound on ``s`` and each group asks for
``k + bound`` films, so the result is exact without a fixed cap and the
requests stay small for the many customers who have seen little.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rental_analytics.functions.ranking import ID_BUCKETS, running_total_before
from rental_analytics.operators.topk import top_k_per_group
from rental_analytics.plans.relations import rentals
from rental_analytics.session import checkpointed
from rental_analytics.sources.tables import Tables, load_tables

RECOMMENDATIONS = 10
#: Model settings: factor rank, regularisation, confidence scale of implicit
#: counts, iterations and the random seed.
ALS_PARAMS = {"rank": 16, "regParam": 0.05, "alpha": 2.0, "maxIter": 10, "seed": 17}


def interactions(t: Tables, rental: DataFrame | None = None) -> DataFrame:
    """(customer_id, film_id, rentals) of current rentals by customers in the
    customer table of films in the catalogue."""
    rental = rental if rental is not None else rentals(t, ["rental_id", "customer_id", "inventory_id"])
    per_copy = rental.groupBy("customer_id", "inventory_id").agg(F.count(F.lit(1)).alias("rentals"))
    return (
        per_copy.join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(t.film.select("film_id"), "film_id")
        .join(t.patron.select("customer_id"), "customer_id", "left_semi")
        .groupBy("customer_id", "film_id")
        .agg(F.sum("rentals").cast("float").alias("rentals"))
    )


def dense_index(ids: DataFrame, col: str, out: str) -> DataFrame:
    """Number the distinct values of ``col`` 0, 1, 2, ... in ascending order,
    as the int ids ALS needs; the count runs over ordered id ranges, so no
    window holds more than 65,536 ids."""
    distinct = ids.select(col).distinct().withColumn("_one", F.lit(1))
    numbered = running_total_before(distinct, [col], "_one", (), ID_BUCKETS, out=out)
    return numbered.select(col, F.col(out).cast("int").alias(out))


def fit_model(triples: DataFrame, params: dict | None = None) -> tuple[ALSModel, DataFrame, DataFrame]:
    """Train ALS on (customer_id, film_id, rentals); returns the model and the
    customer and film index tables."""
    # The index tables are read by training and by every request group, so
    # they are written once to the checkpoint folder.
    users = checkpointed(dense_index(triples, "customer_id", "user"))
    items = checkpointed(dense_index(triples, "film_id", "item"))
    indexed = triples.join(users, "customer_id").join(items, "film_id")
    als = ALS(
        userCol="user", itemCol="item", ratingCol="rentals", implicitPrefs=True, nonnegative=True,
        coldStartStrategy="drop", **{**ALS_PARAMS, **(params or {})},
    )
    return als.fit(indexed), users, items


def recommend_unseen(model: ALSModel, seen: DataFrame, users: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Top ``k`` unseen films per customer by model score.

    ``seen`` holds (customer_id, film_id) pairs already rented."""
    seen_idx = seen.join(users, "customer_id").join(items, "film_id").select("user", "item")
    bounds = checkpointed(
        seen_idx.groupBy("user")
        .agg(F.count(F.lit(1)).alias("_seen"))
        .withColumn("_bound", F.pow(F.lit(4), F.ceil(F.log(4.0, F.col("_seen") + 1))).cast("int"))
    )
    frames = []
    # One request per power of four: at most about 32 distinct bounds.
    for (bound,) in bounds.select("_bound").distinct().orderBy("_bound").collect():
        group = bounds.filter(F.col("_bound") == bound).select("user")
        recs = model.recommendForUserSubset(group, k + bound)
        frames.append(recs.select("user", F.explode("recommendations").alias("r")))
    if not frames:
        return seen.sparkSession.createDataFrame([], "customer_id long, film_id long, score float, recommendation int")
    scored = frames[0]
    for frame in frames[1:]:
        scored = scored.unionByName(frame)
    unseen = scored.select("user", F.col("r.item").alias("item"), F.col("r.rating").alias("score")).join(
        seen_idx, ["user", "item"], "left_anti"
    )
    best = top_k_per_group(unseen, ["user"], [F.col("score").desc(), F.col("item")], k, position="recommendation")
    return best.join(users, "user").join(items, "item").select("customer_id", "film_id", "score", "recommendation")


def collaborative_recommendations(t: Tables, k: int = RECOMMENDATIONS, params: dict | None = None) -> DataFrame:
    """Up to ``k`` unseen films per customer from the factor model, with
    title and score, numbered 1..k."""
    triples = checkpointed(interactions(t))
    model, users, items = fit_model(triples, params)
    recs = recommend_unseen(model, triples.select("customer_id", "film_id"), users, items, k)
    return recs.join(t.film.select("film_id", F.col("title").alias("film")), "film_id").select(
        "customer_id", F.col("recommendation").cast("long").alias("recommendation"), "film_id", "film",
        F.col("score").cast("double").alias("score"),
    )


def collaborative_recommendations_job(spark: SparkSession, path: str) -> DataFrame:
    """Ten unseen films per customer from the factor model."""
    return collaborative_recommendations(load_tables(spark, path))
