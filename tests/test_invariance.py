"""The enriched result does not depend on partition counts, the session time zone or reruns."""

import os
from collections import Counter

from orderlens.plans import enrich as plan
from orderlens.sources.tables import read_all


def _rows(spark, folder):
    return Counter(plan.seller_order_context(read_all(spark, folder)).collect())


def test_partitions_and_session_zone_do_not_change_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    base = _rows(spark, folder)
    conf = spark.conf
    old = {k: conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                    "spark.sql.session.timeZone",
                                    "spark.sql.adaptive.enabled")}
    try:
        conf.set("spark.sql.shuffle.partitions", "11")
        conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        conf.set("spark.sql.adaptive.enabled", "false")
        other = _rows(spark, folder)
    finally:
        for k, v in old.items():
            conf.set(k, v)
    assert base == other and sum(base.values()) > 0


def test_rerun_gives_same_rows(spark):
    from orderlens.jobs import enrichment
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    first = Counter(enrichment.seller_order_context(spark, folder).collect())
    second = Counter(enrichment.seller_order_context(spark, folder).collect())
    assert first == second


def test_empty_inputs_give_empty_results_and_a_full_audit(spark):
    from pyspark.sql import functions as F

    from orderlens.plans.run import run_enrichment
    from orderlens.storage import new_run_folder

    raw = read_all(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    for name in ("shop_orders", "index_quotes"):
        empty = raw.with_(**{name: getattr(raw, name).where(F.lit(False))})
        run = run_enrichment(spark, empty, new_run_folder(spark, "test"))
        assert run.result.count() == 0
        audit = {r.table_name: r for r in run.row_audit.collect()}
        assert set(audit) == {"shop_sellers", "order_lines", "shop_orders", "zip_points",
                              "shop_customers"}
        assert all(r.rows_in - r.rows_out == r.dropped for r in audit.values())


def test_enrichment_plan_stays_on_the_jvm(spark):
    """No Python evaluation node anywhere in the enrichment plan."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    result = plan.seller_order_context(read_all(spark, folder))
    physical = result._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                 "PythonUDF"):
        assert node not in physical


def test_rerun_into_the_same_folder_replaces_the_result(spark):
    from orderlens.plans.run import run_enrichment
    from orderlens.storage import new_run_folder

    raw = read_all(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    folder = new_run_folder(spark, "test")
    first = Counter(run_enrichment(spark, raw, folder).result.collect())
    second = Counter(run_enrichment(spark, raw, folder).result.collect())
    assert first == second and sum(first.values()) > 0
    assert Counter(spark.read.parquet(f"{folder}/result").collect()) == first
