"""Every job that has reference SQL returns the same rows as DuckDB running that SQL."""

import importlib
import inspect

import pytest

from tests.helpers import assert_same, sf_dir

MODULES = [
    "silver_reports", "raw_reports", "layer_reports", "extract_jobs", "message_jobs",
    "load_jobs", "output_jobs", "stream_jobs", "audit_reports",
    "warehouse_jobs", "revenue_reports",
]


def _cases():
    cases = []
    for m in MODULES:
        mod = importlib.import_module(f"orderloom.jobs.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if sql is not None:
                cases.append(pytest.param(fn, sql, id=f"{m}.{name}"))
    return cases


CASES = _cases()


def test_every_module_has_cases():
    assert len(CASES) >= 52


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES)
def test_job_matches_reference_sql(spark, job, sql, folder):
    data = sf_dir(folder)
    assert_same(job(spark, data), sql, data)


def test_ranked_reports_are_in_order(spark, sf001):
    from orderloom.jobs import layer_reports, silver_reports

    places = [r.place for r in silver_reports.cities_by_revenue(spark, sf001).collect()]
    assert places == list(range(1, len(places) + 1))
    revenue = [r.total_revenue for r in silver_reports.cities_by_revenue(spark, sf001).collect()]
    assert revenue == sorted(revenue, reverse=True)
    days = [r.order_date for r in layer_reports.revenue_by_day(spark, sf001).collect()]
    assert days == sorted(days)
    latest = layer_reports.latest_dq_reports(spark, sf001).collect()
    assert [r.place for r in latest] == [1, 2, 3, 4, 5]
