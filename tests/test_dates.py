"""Wall-clock differences of timestamps without time zone do not depend on
the session time zone, and floor division rounds negative values down."""

import datetime as dt

from pyspark.sql import functions as F

from rental_analytics.functions.dates import MICROS_PER_DAY, floor_div, micros_between


def _pairs(spark):
    rows = [
        # spans the 2005-04-03 spring-forward change in New York
        (1, dt.datetime(2005, 4, 2, 12, 0, 0), dt.datetime(2005, 4, 4, 12, 0, 0)),
        # spans the 2005-10-30 fall-back change, with fractional seconds
        (2, dt.datetime(2005, 10, 29, 23, 59, 59, 500000), dt.datetime(2005, 10, 31, 0, 0, 0, 250000)),
        (3, dt.datetime(2006, 2, 14, 15, 16, 3), dt.datetime(2005, 5, 24, 22, 53, 30)),
        (4, dt.datetime(1969, 12, 31, 23, 59, 59), dt.datetime(1970, 1, 1, 0, 0, 1)),
        # 02:26:50 does not exist in New York on 2003-04-06 (clocks skip 02:00-03:00)
        (6, dt.datetime(2003, 4, 1, 0, 0, 0), dt.datetime(2003, 4, 6, 2, 26, 50)),
        (5, None, dt.datetime(2005, 5, 24)),
    ]
    return rows, spark.createDataFrame(rows, "id int, a timestamp_ntz, b timestamp_ntz")


def _expected(a, b):
    if a is None or b is None:
        return None
    d = b - a
    return (d.days * 86_400 + d.seconds) * 1_000_000 + d.microseconds


def test_micros_between_is_wall_clock_in_any_session_zone(spark):
    rows, df = _pairs(spark)
    want = {i: _expected(a, b) for i, a, b in rows}
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/New_York", "Australia/Sydney"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = {r.id: r.m for r in df.select("id", micros_between("a", "b").alias("m")).collect()}
            assert got == want, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_floor_div_matches_python(spark):
    values = [0, 1, -1, MICROS_PER_DAY - 1, MICROS_PER_DAY, -MICROS_PER_DAY - 1, 3 * MICROS_PER_DAY + 5, -7]
    df = spark.createDataFrame([(v,) for v in values], "x long")
    out = df.select("x", floor_div(F.col("x"), MICROS_PER_DAY).alias("q"), floor_div(F.col("x"), 2).alias("s"))
    got = sorted((r.x, r.q, r.s) for r in out.collect())
    assert got == sorted((v, v // MICROS_PER_DAY, v // 2) for v in values)
