"""Hand-made cases for statements, payback, stock-outs, sign-ups and languages."""

from builders import catalogue, money, ts, write_tables
from rental_analytics.model import DUMP_SCHEMAS, SCHEMAS
from rental_analytics.plans import history
from rental_analytics.plans.signups import ingest_signups
from rental_analytics.sources.dump import read_languages, write_dump
from rental_analytics.sources.storage import insert_into, read_appended
from rental_analytics.sources.tables import load_tables


def _loan(i, copy, start, end):
    return {"rental_id": i, "rental_date": ts(start), "return_date": end and ts(end), "inventory_id": copy, "customer_id": 1}


def test_touching_loans_leave_no_gap_and_open_ones_last(spark):
    tables = catalogue([(1, "ALPHA")], {1: [1]})
    tables["inventory"] = [{"inventory_id": 10, "film_id": 1}, {"inventory_id": 11, "film_id": 1}]
    tables["rental"] = [
        _loan(1, 10, "2006-01-01 00:00:00", "2006-01-02 00:00:00"),
        _loan(2, 10, "2006-01-02 00:00:00", "2006-01-03 00:00:00"),
        _loan(3, 11, "2006-01-01 12:00:00", "2006-01-02 12:00:00"),
        _loan(4, 11, "2006-01-05 00:00:00", None),
        _loan(5, 10, "2006-01-09 18:00:00", None),
        _loan(6, 10, "2006-01-04 00:00:00", "2006-01-04 00:00:00"),
    ]
    found = history.film_stockouts(load_tables(spark, write_tables(spark, tables)), "2006-01-10 00:00:00").first()
    assert (found.copies, found.stockouts, found.hours_out) == (2, 2, 30.0)


def test_filters_give_the_same_rows_as_the_whole_report(spark):
    tables = catalogue([(1, "ALPHA"), (2, "BETA")], {1: [1]})
    tables["patron"] = [{"customer_id": 1}, {"customer_id": 2}]
    tables["rental"] = [_loan(1, 10, "2006-01-01 00:00:00", "2006-01-09 00:00:00")]
    pay = lambda i, who: {"payment_id": i, "customer_id": who, "rental_id": 1, "amount": money("9.99"), "payment_date": ts("2006-01-02")}
    tables["payment"] = [pay(1, 1), pay(2, 2), pay(3, 2)]
    t = load_tables(spark, write_tables(spark, tables))
    rows = sorted(history.customer_statement(t).collect())
    assert [(r.customer_id, r.entry, r.kind, str(r.balance)) for r in rows] == [
        (1, 1, "rental", "4.99"), (1, 2, "payment", "-5.00"), (1, 3, "late", "0.00"), (2, 1, "payment", "-9.99"), (2, 2, "payment", "-19.98"),
    ]
    assert sorted(history.customer_statement(t, [2]).collect()) == rows[3:]
    copies = {r.inventory_id: r for r in history.copy_payback(t).collect()}
    assert copies[10].paid_back_at == ts("2006-01-02") and copies[20].paid_back_at is None
    assert history.copy_payback(t, [10]).collect() == [copies[10]]


def test_refused_signups_take_no_id(spark, tmp_path):
    t = load_tables(spark, write_tables(spark, {"patron": [{"customer_id": 7}], "address": [{"address_id": 1}]}))
    table = f"{tmp_path}/customers"
    insert_into(t.patron, table, SCHEMAS["patron"], ["customer_id"])
    # Made-up sign-ups: the second has an unknown address, the third too long a name.
    rows = [(1, 1, "ANN", "LEE", 1), (2, 1, "BO", "LEE", 9), (3, 1, "C" * 46, "LEE", 1), (4, 1, "DI", "LEE", 1)]
    signups = spark.createDataFrame(rows, "source_id long, store_id long, first_name string, last_name string, address_id long")
    signups = signups.selectExpr("*", "cast(null as string) as email")
    accepted = ingest_signups(signups, t.address, table, f"{tmp_path}/refused", "2007-01-01 00:00:00")
    assert {r.source_id: r.customer_id for r in accepted.collect()} == {1: 8, 4: 9}
    assert all(r.activebool and str(r.create_date) == "2007-01-01" for r in accepted.collect())
    refused = {r.source_id: r.problems for r in spark.read.parquet(f"{tmp_path}/refused").collect()}
    assert refused == {2: ["address_id:foreign_key"], 3: ["first_name:length"]}
    assert read_appended(spark, table, SCHEMAS["patron"]).count() == 3


def test_language_names_load_without_padding(spark, tmp_path):
    rows = spark.createDataFrame([(1, "English".ljust(20), ts("2006-01-01"))], DUMP_SCHEMAS["language"])
    write_dump(rows, f"{tmp_path}/language")
    assert read_languages(spark, f"{tmp_path}/language").first().name == "English"
