"""Searching films by the words of their titles and descriptions.

The words of all films are stored once as an inverted index; a search reads the
entries of its own words only.  Rare words count more than common ones, repeats
add less and less, and long texts count less (BM25).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rental_analytics.plans.maintenance import WORD_PATTERN, search_tokens

#: How soon repeats of a word stop adding to the score, and how much long texts lose.
SATURATION, LENGTH_SHARE = 1.2, 0.75

#: Folders the words are dealt into; a search reads those of its words.
WORD_BUCKETS = 64


def _bucket(word: str):
    return F.pmod(F.xxhash64(word), F.lit(WORD_BUCKETS)).cast("int")


def write_film_index(film: DataFrame, folder: str) -> None:
    """Store the films' words under ``folder``, which must not hold an index yet: ``words`` has an entry for each
    film and different word, with the word's weight; ``films`` the titles.

    A word's part of the score depends on its film and the collection only, so
    it is computed here and searches just add up.
    """
    spark = film.sparkSession
    counts = search_tokens(film).select("film_id", F.col("token").alias("word"), F.size("positions").alias("times"))
    counts.write.parquet(f"{folder}/counts")
    film.select("film_id", "title").write.parquet(f"{folder}/films")
    counts = spark.read.parquet(f"{folder}/counts")
    n_films = spark.read.parquet(f"{folder}/films").count()
    lengths = counts.groupBy("film_id").agg(F.sum("times").alias("length"))
    mean = (counts.agg(F.sum("times")).first()[0] or 0) / max(1, n_films)
    holders = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (n_films - F.col("n") + 0.5) / (F.col("n") + 0.5))
    damping = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(float(mean or 1)))
    weighted = counts.join(lengths, "film_id").join(holders, "word").select(
        "word", "film_id", (rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + damping)).alias("weight"), _bucket("word").alias("bucket")
    )
    weighted.repartition("bucket").sortWithinPartitions("bucket", "word").write.partitionBy("bucket").parquet(f"{folder}/words")


def search_films(searches: DataFrame, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` best films for each of the ``searches`` (``search_id``, ``text``)
    in the index under ``folder``: ``search_id``, ``position``, ``film_id``,
    ``title``, ``score``.

    A film is found if it has any word of the search, and scores for each
    different one.  Equal scores are placed by film_id.  A search without words,
    or with unknown ones only, finds nothing.
    """
    spark = searches.sparkSession
    words = spark.read.parquet(f"{folder}/words")
    wanted = searches.select("search_id", F.explode(F.regexp_extract_all(F.col("text"), F.lit(WORD_PATTERN), 0)).alias("word"))
    wanted = wanted.select("search_id", F.lower("word").alias("word")).distinct().withColumn("bucket", _bucket("word"))
    scored = wanted.join(words, ["bucket", "word"]).groupBy("search_id", "film_id").agg(F.round(F.sum("weight"), 6).alias("score"))
    place = F.row_number().over(Window.partitionBy("search_id").orderBy(F.desc("score"), "film_id"))
    best = scored.withColumn("position", place).filter(F.col("position") <= k)
    return best.join(spark.read.parquet(f"{folder}/films"), "film_id").select("search_id", "position", "film_id", "title", "score")
