"""The lifecycle's activity profile on hand-made rows."""

from rental_analytics.operators.activity import activity_profile


def test_one_row_a_day_reaches_a_customers_task(spark):
    rows = [(1, "2005-01-01 08:00:00", "b", 1), (1, "2005-01-01 08:00:00", None, 2), (1, "2005-01-01 09:00:00", "c", 4),
            (1, "2005-01-31 10:00:00", "d", 8), (1, "2005-01-31 11:00:00", "a", None), (None, "2005-01-01 08:00:00", "z", 5)]
    detail = spark.createDataFrame(rows, "k int, at string, item string, paid int").selectExpr(
        "k", "CAST(at AS timestamp_ntz) AS at", "item", "CAST(paid AS decimal(5,2)) AS paid"
    )
    profile = activity_profile(detail, "k", "at", "item", "paid")
    found = {r.k: (r.moments, r.first_items, r.last_items, r.lifetime, r.early) for r in profile.collect()}
    assert found == {1: (4, ["b", None], ["a"], 15, 7), None: (1, ["z"], ["z"], 5, None)}
    # One shuffle to the day and one to the customer.
    plan = profile._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") == 2
