"""Plan shapes that matter at scale: no Python in the plans, no product in
the recommendations, pruned scans."""

import pytest

from rental_analytics.plans import lifecycle, recommend, reports
from rental_analytics.sources.tables import load_tables
from support import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def t(spark):
    return load_tables(spark, data_dir("sf0.001"))


def test_recommendations_build_no_product(t):
    plan = _plan(recommend.film_recommendations(t))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan


def test_lifecycle_runs_without_python(t):
    plan = _plan(lifecycle.customer_lifecycle(t))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_report_scan_reads_only_needed_columns(t):
    plan = _plan(reports.top_films_by_category(t))
    rental_scan = [line for line in plan.splitlines() if "rental.parquet" in line and "ReadSchema" in line]
    assert rental_scan and all("return_date" not in line and "staff_id" not in line for line in rental_scan)
