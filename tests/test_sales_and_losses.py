"""Seller and state reports, losses of the enrichment, weather bounds, gated and monthly loads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.jobs import enrichment, reports
from orderlens.operators import quality, sellers
from test_loads import D1, D2, SCHEMA, _row

TOTALS = "seller_id string, order_purchase_timestamp timestamp_ntz"


def _rowset(df):
    return {tuple(r) for r in df.collect()}


def test_state_revenue_uses_the_orders_customer(spark):
    result = spark.createDataFrame([_row("a", "s", D1), _row("a", "t", D1, 2.5), _row("b", "s", D2)],
                                   SCHEMA)
    orders = spark.createDataFrame([("a", "c1"), ("b", "c2")], "order_id string, customer_id string")
    customers = spark.createDataFrame([("c1", "SP")], "customer_id string, customer_state string")
    assert _rowset(sellers.state_monthly_revenue(result, orders, customers)) == {
        ("SP", D1, 1, 2, 12.5), (None, D1, 1, 1, 10.0)}


def test_cohorts_list_months_without_sales(spark):
    at = dt.datetime
    totals = spark.createDataFrame([
        ("s", at(2017, 1, 5)), ("s", at(2017, 1, 9)), ("s", at(2017, 4, 1, 9)), ("t", at(2017, 1, 7)),
        # 22:30 on the last day of March is April in UTC.
        ("u", at(2017, 3, 31, 22, 30)),
        # Skipped by the clock change, so it is no sale.
        ("v", at(2017, 10, 15, 0, 30))], TOTALS)
    jan, feb, mar, apr = (dt.date(2017, m, 1) for m in (1, 2, 3, 4))
    assert _rowset(sellers.cohort_activity(totals)) == {
        (jan, feb, 2, 0), (jan, mar, 2, 0), (jan, apr, 2, 1)}
    assert sellers.cohort_activity(totals.limit(0)).count() == 0


def test_delivery_distance(spark):
    lines = spark.createDataFrame(
        [("s", "c1", 1.0), ("s", "c2", None), ("s", "c3", 9.0), ("t", "c1", None), ("x", "c1", 1.0)],
        "seller_id string, customer_id string, freight_value double")
    shops = spark.createDataFrame([("s", "00001"), ("t", "00001"), ("x", "1")],
                                  "seller_id string, seller_zip_code_prefix string")
    customers = spark.createDataFrame([("c1", "00001"), ("c2", "00002"), ("c3", None)],
                                      "customer_id string, customer_zip_code_prefix string")
    points = spark.createDataFrame([("00001", 0.0, 0.0), ("00002", 0.0, 90.0)],
                                   "zip_code_prefix string, latitude double, longitude double")
    rows = {r[0]: tuple(r)[1:] for r in
            sellers.delivery_distance(lines, shops, customers, points).collect()}
    quarter = 6371.0 * 3.141592653589793 / 2
    assert rows["s"] == (2, pytest.approx(quarter / 2), pytest.approx(quarter), 1.0)
    assert rows["t"] == (1, 0.0, 0.0, None)
    assert set(rows) == {"s", "t"}


def test_weather_bounds_and_violations(spark):
    daily = spark.createDataFrame(
        [(-23.625, -46.625, dt.date(2017, 1, d), t, p) for d, t, p in
         [(1, 10.0, 0.0), (2, 12.0, 0.0), (3, 14.0, None)]],
        "latitude double, longitude double, obs_date date, mean_temp double, precipitation double")
    bounds = quality.weather_bounds(daily)
    assert {tuple(r)[3:] for r in bounds.collect()} == {
        ("temperature", 6.0, 18.0), ("precipitation", 0.0, 0.0)}
    result = spark.createDataFrame([_row("a", "s", D1), _row("b", "s", D1, lat=-10.0)], SCHEMA) \
        .withColumn("delivery_location_latitude",
                    F.when(F.col("order_id") == "a", -23.6).otherwise(-10.0))
    found = {(r.latitude, r.measure): (r.low, r.rows, r.violations, r.passed)
             for r in quality.weather_by_location(result, bounds).collect()}
    assert found[(-23.625, "temperature")] == (6.0, 1, 1, False)
    assert found[(-9.875, "temperature")] == (None, 1, 0, True)


def test_lost_and_kept_pairs_are_all_pairs(spark, sf001, odd):
    for folder in (sf001, odd):
        lost = enrichment.enrichment_losses(spark, folder)
        pairs = ["order_id", "seller_id"]
        kept = enrichment.seller_order_context(spark, folder).select(pairs).distinct()
        everything = enrichment.join_items_orders(spark, folder).select(pairs).distinct()
        assert _rowset(lost.select(pairs)).isdisjoint(_rowset(kept))
        assert _rowset(lost.select(pairs)) | _rowset(kept) == _rowset(everything)


def test_state_revenue_adds_up_to_seller_revenue(spark, sf001):
    def per_month(df):
        return {r[0]: (r[1], round(r[2], 2))
                for r in df.groupBy("month").agg(F.sum("rows"), F.sum("revenue")).collect()}

    assert per_month(reports.state_monthly_revenue(spark, sf001)) == per_month(
        reports.seller_monthly_performance(spark, sf001))
