"""Hand-made cases for stock, balances, rewards and text helpers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import catalogue, money, ts, write_tables
from rental_analytics.functions.text import array_text, group_concat, parse_array_text, person_name
from rental_analytics.plans import stock
from rental_analytics.sources.tables import load_tables


def test_stock_status_and_partition(spark):
    tables = catalogue([(1, "ALPHA"), (2, "BETA"), (3, "GAMMA")], {1: [1]})
    tables["rental"] = [
        {"rental_id": 1, "rental_date": ts("2005-05-01 10:00:00"), "inventory_id": 20, "customer_id": 1,
         "return_date": ts("2005-05-02 10:00:00"), "last_update": ts("2005-05-02 10:00:00")},
        # a stale open version of rental 1, delivered after the returned one
        {"rental_id": 1, "rental_date": ts("2005-05-01 10:00:00"), "inventory_id": 20, "customer_id": 1,
         "return_date": None, "last_update": ts("2005-05-01 10:00:00")},
        {"rental_id": 2, "rental_date": ts("2005-05-03 10:00:00"), "inventory_id": 30, "customer_id": 7},
        {"rental_id": 3, "rental_date": ts("2005-05-04 10:00:00"), "inventory_id": 30, "customer_id": 8},
        {"rental_id": 4, "rental_date": ts("2005-05-04 10:00:00"), "inventory_id": 999, "customer_id": 9},
    ]
    path = write_tables(spark, tables)
    status = {r.inventory_id: r.in_stock for r in stock.inventory_in_stock_job(spark, path).collect()}
    assert status == {10: True, 20: True, 30: False}
    holders = {r.inventory_id: r.customer_id for r in stock.inventory_held_by_customer_job(spark, path).collect()}
    assert holders == {10: None, 20: None, 30: 8}
    t = load_tables(spark, path)
    ins = {r.inventory_id for r in stock.films_in_stock(t).collect()}
    outs = {r.inventory_id for r in stock.films_not_in_stock(t).collect()}
    assert ins | outs == {10, 20, 30} and not ins & outs
    assert [r.inventory_id for r in stock.films_in_stock(t, film_id=2).collect()] == [20]


def test_balance_with_late_fee(spark):
    tables = catalogue([(1, "ALPHA")], {1: [1]})
    tables["film"][0].update(rental_rate=money("2.99"), rental_duration=3)
    tables["patron"] = [{"customer_id": 1}, {"customer_id": 2}]
    tables["rental"] = [
        {"rental_id": 1, "rental_date": ts("2005-05-01 10:00:00"), "inventory_id": 10, "customer_id": 1,
         "return_date": ts("2005-05-06 12:00:00")},
    ]
    tables["payment"] = [{"payment_id": 1, "customer_id": 1, "rental_id": 1, "amount": money("2.99"),
                          "payment_date": ts("2005-05-01 10:00:00")}]
    path = write_tables(spark, tables)
    got = {r.customer_id: str(r.balance) for r in stock.customer_balance_job(spark, path, "2005-06-01 00:00:00").collect()}
    assert got == {1: "2.00", 2: "0.00"}


def _reward_tables(count, total):
    pays = [{"payment_id": i, "customer_id": 1, "rental_id": 1, "amount": money(total / count),
             "payment_date": ts("2006-03-15 10:00:00")} for i in range(count)]
    return {"patron": [{"customer_id": 1}], "payment": pays}


def test_rewards_thresholds_are_strict(spark):
    at = write_tables(spark, _reward_tables(4, 10.0))
    assert stock.rewards_report(load_tables(spark, at), 3, "10.00", dt.date(2006, 6, 15)).count() == 0
    above = write_tables(spark, _reward_tables(4, 12.0))
    assert stock.rewards_report(load_tables(spark, above), 3, "10.00", dt.date(2006, 6, 15)).count() == 1
    with pytest.raises(ValueError):
        stock.rewards_report(load_tables(spark, above), 0, "10.00", dt.date(2006, 6, 15))


def test_reward_month_wraps_the_year():
    assert stock.reward_month(dt.date(2006, 2, 10)) == (dt.date(2005, 11, 1), dt.date(2005, 11, 30))
    assert stock.reward_month(dt.date(2008, 5, 31)) == (dt.date(2008, 2, 1), dt.date(2008, 2, 29))


def test_group_concat_skips_nulls(spark):
    df = spark.createDataFrame([(1, "b"), (1, None), (1, "a"), (1, ""), (2, None)], "k long, v string")
    got = {r.k: r.s for r in df.groupBy("k").agg(group_concat("v").alias("s")).collect()}
    assert got == {1: ", a, b", 2: None}


def test_proper_case_names(spark):
    df = spark.createDataFrame([("MARY ANN", "LEE")], "f string, l string")
    assert df.select(person_name("f", "l", proper_case=True)).first()[0] == "Mary annLee"


def test_array_text_round_trip(spark):
    # made-up values covering every quoting rule
    values = [["a", "b c", "", "NULL", None, 'q"x', "back\\slash", "{b}", "x,y"], [], None]
    df = spark.createDataFrame([(v,) for v in values], "a array<string>")
    text = [r[0] for r in df.select(array_text("a")).collect()]
    assert text == ['{a,"b c","","NULL",NULL,"q\\"x","back\\\\slash","{b}","x,y"}', "{}", None]
    back = [r[0] for r in df.select(parse_array_text(array_text("a"))).collect()]
    assert back == values
    assert df.select(F.lit(1)).count() == 3


def test_copies_are_overdue_from_the_first_moment(spark):
    tables = catalogue([(1, "ALPHA")], {1: [1]})
    rental = lambda i, start: {"rental_id": i, "rental_date": ts(start), "inventory_id": 10, "customer_id": 1}
    # Films are rented for 3 days: 5 hours over, a day over, and exactly due.
    tables["rental"] = [rental(1, "2005-05-01 07:00:00"), rental(2, "2005-04-30 12:00:00"), rental(3, "2005-05-01 12:00:00")]
    found = stock.overdue_rentals(load_tables(spark, write_tables(spark, tables)), "2005-05-04 12:00:00").collect()
    assert {r.rental_id: r.days_overdue for r in found} == {1: 0, 2: 1}


def test_array_text_keeps_newlines(spark):
    df = spark.createDataFrame([(["a\nb", "c", "\n"],)], "x array<string>")
    assert df.select(parse_array_text(array_text("x")).alias("y")).first().y == ["a\nb", "c", "\n"]
