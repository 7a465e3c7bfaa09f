"""Dump files, storage layouts and typed scans."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from builders import write_tables
from rental_analytics.model import SCHEMAS
from rental_analytics.sources.dump import read_dump, write_dump
from rental_analytics.sources.storage import (
    KeyViolation, create_table_as, insert_into, read_appended, read_snapshot, versions, write_snapshot,
)
from rental_analytics.sources.tables import load_tables, table_conformance


def test_dump_round_trip_with_odd_values(spark, scratch):
    # a made-up staff row with an empty field, a tab, a newline, a backslash and bytes
    rows = [
        (1, "Ola", "", 3, None, 1, True, "o\tla", "back\\slash\nline", bytearray(b"\x00\xffpic"), dt.datetime(2006, 2, 15, 3, 57, 16, 500000)),
        (2, "Pim", "Sample", 4, "pim@example.org", 2, False, "pim", None, None, dt.datetime(2006, 2, 15, 3, 57, 16)),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["staff"])
    write_dump(df, f"{scratch}/staff")
    back = read_dump(spark, f"{scratch}/staff", SCHEMAS["staff"])
    assert sorted(back.collect()) == sorted(df.collect())
    text = b"".join(open(os.path.join(f"{scratch}/staff", n), "rb").read() for n in sorted(os.listdir(f"{scratch}/staff")) if n.startswith("part"))
    assert b"o\\tla" in text and b"\\N" in text and b"\r\n\\.\r\n" in text
    assert b"\\\\x00ff" in text


def test_film_dump_round_trip(spark, scratch):
    films = load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).film
    write_dump(films, f"{scratch}/film")
    back = read_dump(spark, f"{scratch}/film", SCHEMAS["film"])
    assert back.exceptAll(films).count() == 0 and films.exceptAll(back).count() == 0


def test_create_table_as_skips_an_existing_table(spark, scratch):
    first = spark.createDataFrame([(1, 2)], "a long, b long")
    other = spark.createDataFrame([(3, 4)], "a long, b long")
    create_table_as(first, f"{scratch}/t")
    assert create_table_as(other, f"{scratch}/t").collect() == first.collect()


def test_snapshots_ignore_unfinished_versions(spark, scratch):
    table = f"{scratch}/snap"
    write_snapshot(spark.createDataFrame([(1,)], "a long"), table)
    os.makedirs(f"{table}/v000002")  # a version whose write never finished
    assert versions(spark, table) == [1]
    write_snapshot(spark.createDataFrame([(2,)], "a long"), table, 3)
    write_snapshot(spark.createDataFrame([(9,)], "a long"), table, 3)  # replay: left as it is
    assert [r.a for r in read_snapshot(spark, table, SCHEMAS["category"].__class__([]).add("a", "long")).collect()] == [2]


def test_insert_checks_keys_against_the_table(spark, scratch):
    schema = SCHEMAS["category"]
    rows = lambda ids: spark.createDataFrame([(i, f"c{i}", dt.datetime(2006, 1, 1)) for i in ids], schema)
    table = f"{scratch}/cat"
    insert_into(rows([1, 2]), table, schema, ["category_id"])
    with pytest.raises(KeyViolation):
        insert_into(rows([2, 3]), table, schema, ["category_id"])
    insert_into(rows([3]), table, schema, ["category_id"])
    assert sorted(r.category_id for r in read_appended(spark, table, schema).collect()) == [1, 2, 3]


def test_conformance_flags_a_wrong_type(spark, scratch):
    path = write_tables(spark, {})
    bad = f"{scratch}/bad"
    os.makedirs(bad)
    for name in os.listdir(path):
        os.symlink(os.path.join(path, name), os.path.join(bad, name))
    os.remove(os.path.join(bad, "category.parquet"))
    spark.createDataFrame([(1, "x")], "category_id int, name string").withColumn("last_update", F.lit(None).cast("timestamp_ntz")).write.parquet(f"{bad}/category.parquet")
    got = {r.table_name: r.schema_ok for r in table_conformance(spark, bad).collect()}
    assert got["category"] is False and got["rental"] is True


def test_rental_state_merges_only_touched_ranges(spark, scratch):
    from rental_analytics.sources.ingest import merge_rental_feed, read_rental_state
    from rental_analytics.sources.feeds import current_rentals
    from rental_analytics.sources.storage import list_folders

    def rental(i, day, returned, updated):
        ret = dt.datetime(2005, 5, day + 1) if returned else None
        return (i, dt.datetime(2005, 5, day), 10, 1, ret, 1, dt.datetime(2005, 5, updated))

    first = [rental(i, 1 + i % 20, False, 1) for i in range(0, 64)]
    second = [rental(i, 1 + i % 20, True, 25) for i in range(40, 64)] + [rental(i, 2, False, 26) for i in range(64, 70)]
    late = [rental(3, 1 + 3 % 20, True, 28)]
    frames = [spark.createDataFrame(rows, SCHEMAS["rental"]) for rows in (first, second, late)]
    want = sorted(current_rentals(frames[0].unionByName(frames[1]).unionByName(frames[2])).collect())
    for order in ([0, 1, 2], [2, 1, 0], [1, 0, 2, 1]):
        table = f"{scratch}/state-{''.join(map(str, order))}"
        for i in order:
            merge_rental_feed(spark, table, frames[i], range_bits=4)
        assert sorted(read_rental_state(spark, table).collect()) == want
    table = f"{scratch}/state-012"
    # the late update of rental 3 rewrote only the range of ids 0..15
    assert list_folders(spark, f"{table}/v000003") == ["range=0"]


def test_empty_feeds_give_empty_tables(spark, scratch):
    from rental_analytics.sources.ingest import ingest_payments, merge_rental_feed

    t = load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert merge_rental_feed(spark, f"{scratch}/rentals", t.rental.limit(0)).count() == 0
    t.payment.limit(0).write.parquet(f"{scratch}/tables/payment.parquet")
    for name in ("rental", "patron", "staff"):
        getattr(t, name).write.parquet(f"{scratch}/tables/{name}.parquet")
    clean, quarantine = ingest_payments(load_tables(spark, f"{scratch}/tables"), f"{scratch}/payments")
    assert clean.count() == quarantine.count() == 0
