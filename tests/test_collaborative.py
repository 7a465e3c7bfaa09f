"""The factor model recommends unseen films that predict held-out rentals
far better than chance."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from rental_analytics.plans import collaborative as cf
from rental_analytics.plans.relations import rentals
from rental_analytics.sources.tables import load_tables
from support import data_dir


def test_held_out_latest_film_is_predicted(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    triples = cf.interactions(t).checkpoint()
    current = rentals(t, ["rental_id", "customer_id", "inventory_id", "rental_date"])
    order = Window.partitionBy("customer_id").orderBy(F.col("rental_date").desc(), F.col("rental_id").desc())
    latest = (
        current.join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
        .withColumn("n", F.row_number().over(order))
        .filter("n = 1")
        .select("customer_id", "film_id")
    )
    eligible = triples.groupBy("customer_id").count().filter("count >= 5").select("customer_id")
    held = latest.join(eligible, "customer_id").join(triples, ["customer_id", "film_id"], "left_semi").checkpoint()
    train = triples.join(held, ["customer_id", "film_id"], "left_anti")
    model, users, items = cf.fit_model(train)
    recs = cf.recommend_unseen(model, train.select("customer_id", "film_id"), users, items, 10).checkpoint()
    seen = train.select("customer_id", "film_id")
    assert recs.join(seen, ["customer_id", "film_id"], "left_semi").count() == 0
    per_customer = recs.groupBy("customer_id").agg(F.max("recommendation").alias("k")).collect()
    assert per_customer and all(r.k <= 10 for r in per_customer)
    hit_rate = recs.join(held, ["customer_id", "film_id"]).count() / held.count()
    chance = 10 / triples.select("film_id").distinct().count()
    assert hit_rate > 5 * chance
