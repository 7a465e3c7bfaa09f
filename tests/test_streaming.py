"""Streams: several micro-batches, a stop and restart, and a replayed batch
all end in the batch result."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from builders import catalogue, money, ts, write_tables
from rental_analytics.plans.lifecycle import customer_lifecycle
from rental_analytics.sources.feeds import current_rentals
from rental_analytics.sources.tables import load_tables
from rental_analytics.streaming import feeds
from support import assert_same_rows, data_dir, spark_rows


def _split_feed(source_dir, target_dir, parts):
    """Write the rental feed as ``parts`` files in file order."""
    table = pq.read_table(os.path.join(source_dir, "rental.parquet"))
    step = -(-table.num_rows // parts)
    os.makedirs(target_dir, exist_ok=True)
    names = []
    for i in range(parts):
        name = os.path.join(target_dir, f"rental-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feed"))
    src = data_dir("sf0.001")
    staged = str(tmp_path_factory.mktemp("staged"))
    files = _split_feed(src, staged, 4)
    return src, folder, files


def _forget_last_commit(checkpoint):
    """Drop the record of the last committed batch (and its checksum), as
    if the run had stopped just before committing it."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        path = os.path.join(commits, name)
        if os.path.exists(path):
            os.remove(path)


def _move_in(files, folder, upto):
    for f in files[:upto]:
        target = os.path.join(folder, os.path.basename(f))
        if not os.path.exists(target):
            with open(f, "rb") as a, open(target, "wb") as b:
                b.write(a.read())


def test_rental_state_stream_restart_and_replay(spark, feed, scratch):
    src, _, files = feed
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    table, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")
    _move_in(files, folder, 2)
    feeds.start_rental_state_stream(spark, folder, table, ckpt, files_per_batch=1).awaitTermination()
    _move_in(files, folder, 4)
    feeds.start_rental_state_stream(spark, folder, table, ckpt, files_per_batch=1).awaitTermination()
    want = spark_rows(current_rentals(load_tables(spark, src).rental))
    assert_same_rows(spark_rows(feeds.current_state(spark, table)), want)
    # forget that the last batch was committed: it runs again and changes nothing
    _forget_last_commit(ckpt)
    feeds.start_rental_state_stream(spark, folder, table, ckpt, files_per_batch=1).awaitTermination()
    assert_same_rows(spark_rows(feeds.current_state(spark, table)), want)


def test_lifecycle_stream_matches_full_build(spark, feed, scratch):
    src, _, files = feed
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    t = load_tables(spark, src)
    _move_in(files, folder, 1)
    feeds.start_lifecycle_stream(t, folder, out, ckpt, files_per_batch=1).awaitTermination()
    _move_in(files, folder, 4)
    feeds.start_lifecycle_stream(t, folder, out, ckpt, files_per_batch=2).awaitTermination()
    want = spark_rows(customer_lifecycle(t, incremental=True))
    assert_same_rows(spark_rows(feeds.lifecycle_table(spark, out)), want)
    _forget_last_commit(ckpt)
    feeds.start_lifecycle_stream(t, folder, out, ckpt, files_per_batch=2).awaitTermination()
    assert_same_rows(spark_rows(feeds.lifecycle_table(spark, out)), want)


def test_lifecycle_stream_sees_payments_added_between_batches(spark, scratch):
    data = catalogue([(1, "ALPHA")], {1: [1]})
    data["patron"] = [{"customer_id": 1}, {"customer_id": 2}]
    data["rental"] = [{"rental_id": 1, "rental_date": ts("2005-05-01 10:00:00"), "inventory_id": 10, "customer_id": 1}]
    data["payment"] = [{"payment_id": 1, "customer_id": 1, "rental_id": 1, "amount": money("10.00")}]
    t = load_tables(spark, write_tables(spark, data))
    assert t.payment.count() == 1  # the bundle has listed the table's files
    feed, out, ckpt = (os.path.join(scratch, name) for name in ("in", "out", "ckpt"))
    t.rental.write.parquet(feed)
    feeds.start_lifecycle_stream(t, feed, out, ckpt).awaitTermination()
    late = t.payment.withColumn("payment_id", F.lit(2).cast("long")).withColumn("amount", F.lit("5.00").cast(t.payment.schema["amount"].dataType))
    late.write.mode("append").parquet(f"{t.path}/payment.parquet")
    new = t.rental.withColumn("rental_id", F.lit(2).cast("long")).withColumn("customer_id", F.lit(2).cast("long"))
    new.write.mode("append").parquet(feed)
    feeds.start_lifecycle_stream(t, feed, out, ckpt).awaitTermination()
    assert {r.customer_id: r.lifetime_revenue for r in feeds.lifecycle_table(spark, out).collect()}[1] == 15.0


def test_empty_rental_feed_gives_an_empty_state(spark):
    path = write_tables(spark, {})
    assert feeds.rental_state_stream_job(spark, path).count() == 0
