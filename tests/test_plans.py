"""Physical plans: no Python in the hot path, partial dedup before shuffles, pruned scans."""

from orderloom.jobs import raw_reports, silver_reports
from orderloom.operators.cleaning import clean_orders
from orderloom.sources.tables import order_records


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_in_revenue_and_cleaning_plans(spark, sf001):
    for df in (silver_reports.revenue_by_city(spark, sf001), raw_reports.clean_strict(spark, sf001),
               raw_reports.dq_report_per_load(spark, sf001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_first_arrival_dedup_limits_rows_before_the_shuffle(spark, sf001):
    plan = _plan(raw_reports.dedup_keep_first(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_canonical_city_runs_on_distinct_spellings_only(spark, sf001):
    plan = _plan(raw_reports.city_spelling_variants(spark, sf001))
    python_at = plan.find("ArrowEvalPython")
    assert python_at >= 0
    assert "HashAggregate" in plan[python_at:]


def test_run_filter_and_columns_reach_the_scan(spark, sf001):
    from pyspark.sql import functions as F

    df = clean_orders(order_records(spark, sf001).where(F.col("run_id") == 3)).select("order_id", "amount")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(run_id), EqualTo(run_id,3)]" in plan
    assert "source_system" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_current_silver_is_read_by_more_tasks_as_it_grows(spark, sf001):
    import tempfile

    from pyspark.sql import functions as F

    from orderloom.plans.warehouse import Warehouse
    from orderloom.sources.tables import silver_versions

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="orderloom-silver-")).provision()
    wh.append("silver_orders", silver_versions(spark, sf001))
    kept = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        assert wh.current_silver().rdd.getNumPartitions() == 37
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", kept)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_current_version_views_limit_rows_before_the_shuffle(spark, sf001):
    from orderloom.jobs import layer_reports

    for df in (silver_reports.silver_current(spark, sf001), layer_reports.gold_current(spark, sf001)):
        plan = _plan(df)
        assert "WindowGroupLimit" in plan
        partial_at = plan.find("Partial")
        assert partial_at > plan.find("Exchange") >= 0
