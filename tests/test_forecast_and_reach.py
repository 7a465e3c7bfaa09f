"""Forecasts, store reach, film terms and film search on small or made-up tables."""

import datetime as dt
import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from builders import catalogue, money, ts, write_tables
from rental_analytics.plans import forecast, reach, search, stock, terms
from rental_analytics.sources.tables import load_tables
from support import data_dir, duckdb_over, spark_rows


def test_forecast_beats_the_mean_and_ignores_what_comes_later(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    rows = forecast.value_forecast(t, "2006-10-01 00:00:00").collect()
    mean = sum(float(r.actual) for r in rows) / len(rows)
    error = sum(abs(r.forecast - float(r.actual)) for r in rows)
    assert len(rows) >= 300 and error <= 0.6 * sum(abs(mean - float(r.actual)) for r in rows)
    assert all(math.isfinite(r.forecast) and r.forecast >= 0 for r in rows)
    cutoff = F.lit("2006-10-01").cast("timestamp_ntz")
    earlier = t.replace(rental=t.rental.filter(F.col("rental_date") < cutoff), payment=t.payment.filter(F.col("payment_date") < cutoff))
    again = {r.customer_id: r for r in forecast.value_forecast(earlier, "2006-10-01 00:00:00").collect()}
    assert {r.customer_id: round(r.forecast, 6) for r in rows} == {c: round(r.forecast, 6) for c, r in again.items()}
    assert all(r.actual == 0 for r in again.values())
    assert forecast.value_forecast(t, "1999-01-01 00:00:00").count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_store_reach_is_near_the_exact_count(spark, scale):
    path = data_dir(scale)
    exact = {(s, d, day): n for s, d, day, n in duckdb_over(path).execute("""
        WITH cur AS (SELECT rental_id, arg_max(inventory_id, last_update) AS inventory_id, arg_max(customer_id, last_update) AS customer_id,
                            CAST(arg_max(rental_date, last_update) AS DATE) AS day FROM rental GROUP BY 1),
        visits AS (SELECT DISTINCT store_id, customer_id, day FROM cur JOIN inventory USING (inventory_id)),
        days AS (SELECT CAST(unnest(generate_series((SELECT min(day) FROM visits), (SELECT max(day) FROM visits), INTERVAL 1 DAY)) AS DATE) AS day)
        SELECT s.store_id, p.days, d.day, count(DISTINCT v.customer_id)
        FROM (SELECT DISTINCT store_id FROM visits) s CROSS JOIN days d CROSS JOIN (VALUES (7), (28), (364)) p(days)
        LEFT JOIN visits v ON v.store_id = s.store_id AND v.day <= d.day AND v.day > d.day - p.days GROUP BY 1, 2, 3""").fetchall()}
    found = {(r.store_id, r.days, r.day): r.customers for r in reach.store_reach_job(spark, path).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= max(2, 0.05 * n) and (n or not found[k]) for k, n in exact.items())


def test_new_days_join_the_stored_summaries(spark, scratch):
    t = load_tables(spark, data_dir("sf0.001"))
    before = F.col("rental_date") < F.lit("2005-07-09").cast("timestamp_ntz")
    reach.update_reach(t.replace(rental=t.rental.filter(before)), f"{scratch}/reach")
    updated = reach.update_reach(t, f"{scratch}/reach", "2005-07-09")
    whole = reach.update_reach(t, f"{scratch}/whole")
    estimate = lambda df: spark_rows(df.select("store_id", "level", "block", F.hll_sketch_estimate("customers")))
    assert estimate(updated) == estimate(whole)


def test_rates_are_those_of_the_rental_date(spark, scratch):
    tables = catalogue([(1, "Heron")]) | {
        "patron": [{"customer_id": 5}],
        "rental": [
            {"rental_id": n, "customer_id": 5, "inventory_id": 10, "rental_date": ts(day), "return_date": ts(back) if back else None}
            for n, day, back in [(1, "2005-01-31", "2005-02-03"), (2, "2005-02-01", "2005-02-04"), (3, "2005-03-01", None)]
        ],
        "payment": [{"payment_id": 1, "customer_id": 5, "rental_id": 1, "amount": money("2.00")}] * 2,
    }
    t = load_tables(spark, write_tables(spark, tables))
    versions = [(1, None, money("2.00"), 1), (1, ts("2005-02-01"), money("3.00"), 3), (1, ts("2005-04-01"), money("9.00"), 3)]
    schema = "film_id long, valid_from timestamp_ntz, rental_rate decimal(4,2), rental_duration int"
    stored = terms.write_film_terms(spark.createDataFrame(versions, schema), f"{scratch}/terms")
    rows = {r.rental_id: tuple(map(float, r[1:])) for r in terms.charge_audit(t, stored).collect()}
    assert rows == {1: (2, 2, 2, -2), 2: (3, 0, 0, -3), 3: (3, 0, 0, -3)}
    assert stock.customer_balances(t, "2005-06-01", terms=stored).first().balance == money("8.00")
    assert stock.customer_balances(t, "2005-06-01").first().balance == money("12.97")


def test_search_equals_scoring_every_film(spark, scratch):
    films = [(1, "The HERON", "A heron and a hero; the end."), (2, "Été 2", None), (3, "Heron Heron", ""), (4, "--", None), (5, "The End", "heron")]
    search.write_film_index(spark.createDataFrame(films, "film_id long, title string, description string"), scratch)
    words = {i: Counter(re.findall(r"\w+", f"{title} {text or ''}".lower())) for i, title, text in films}
    mean = sum(c.total() for c in words.values()) / len(films)

    def plain(text):
        scores = Counter()
        for word in set(re.findall(r"\w+", text.lower())):
            n = sum(word in c for c in words.values())
            for i, c in words.items():
                if word in c:
                    scores[i] += math.log(1 + (len(films) - n + 0.5) / (n + 0.5)) * 2.2 * c[word] / (c[word] + 0.3 + 0.9 * c.total() / mean)
        return [(i, round(s, 6)) for i, s in sorted(scores.items(), key=lambda x: (-round(x[1], 6), x[0]))[:2]]

    asked = ["heron, the HERON!", "end the", "été", "nothing here", "?"]
    found = search.search_films(spark.createDataFrame(list(enumerate(asked)), "search_id long, text string"), scratch, 2)
    results = {}
    for r in found.orderBy("search_id", "position").collect():
        results.setdefault(r.search_id, []).append((r.film_id, r.score))
    assert results == {i: best for i, text in enumerate(asked) if (best := plain(text))}


def test_status_of_one_copy(spark):
    open_loan = {"rental_id": 1, "customer_id": 5, "inventory_id": 10, "rental_date": dt.datetime(2005, 1, 1)}
    t = load_tables(spark, write_tables(spark, catalogue([(1, "Heron"), (2, "Stork")]) | {"rental": [open_loan]}))
    assert [tuple(r) for r in stock.inventory_status(t, inventory_id=10).collect()] == [(10, 1, 1, False)]
    assert [tuple(r) for r in stock.inventory_holders(t, inventory_id=10).collect()] == [(10, 5)]
    assert [tuple(r) for r in stock.inventory_holders(t, inventory_id=20).collect()] == [(20, None)]
