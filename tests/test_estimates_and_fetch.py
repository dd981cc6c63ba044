"""Approximate aggregates against exact answers, and the fetch job with transports built here."""

import datetime as dt
import json

from pyspark.sql import functions as F

from orderlens.jobs import reports
from orderlens.operators import clean
from orderlens.sources import weather_service
from orderlens.sources.tables import read_table


def test_approx_distinct_customers_within_bounds(spark, sf001):
    est = {r.seller_id: r.est_customers
           for r in reports.approx_distinct_customers_per_seller(spark, sf001).collect()}
    tables, totals = reports._order_seller_totals(spark, sf001)
    exact = {r.seller_id: r.n for r in totals.join(
        tables.customers.select("customer_id", "customer_unique_id"), "customer_id", "left")
        .groupBy("seller_id").agg(F.count_distinct("customer_unique_id").alias("n")).collect()}
    assert set(est) == set(exact)
    close = sum(abs(est[s] - exact[s]) <= max(2, 0.05 * exact[s]) for s in exact)
    assert close >= 0.95 * len(exact)
    assert all(abs(est[s] - exact[s]) <= max(2, 0.15 * exact[s]) for s in exact)


def test_approx_quantiles_within_rank_error(spark, sf001):
    _, totals = reports._order_seller_totals(spark, sf001)
    values = sorted(r.total_order_value for r in totals.collect())
    n = len(values)
    for row in reports.approx_order_value_quantiles(spark, sf001).collect():
        assert row.value in values
        rank = sum(v <= row.value for v in values)
        assert abs(rank - row.quantile * n) <= max(1, 0.01 * n)


def test_top_sellers_match_exact_counts(spark, sf001):
    items = clean.clean_order_items(read_table(spark, sf001, "order_lines"))
    exact = {r.seller_id: r["count"] for r in items.groupBy("seller_id").count().collect()}
    total = sum(exact.values())
    top = reports.approx_top_sellers(spark, sf001).collect()
    tenth = sorted(exact.values(), reverse=True)[9]
    assert len(top) == 10
    assert all(exact[r.seller_id] >= tenth - 0.01 * total for r in top)
    assert all(abs(r.est_lines - exact[r.seller_id]) <= 0.01 * total for r in top)
    assert {s for s, c in exact.items() if c >= 0.05 * total} <= {r.seller_id for r in top}


def test_retries_wait_between_attempts_only():
    waits = []
    answers = iter([ConnectionError("down"), (503, "busy"), (200, "ok")])

    def call():
        a = next(answers)
        if isinstance(a, Exception):
            raise a
        return a

    assert weather_service.with_retries(call, 3, 5.0, waits.append) == (3, 200, "ok", None)
    assert waits == [5.0, 5.0]
    waits.clear()
    used, status, _, error = weather_service.with_retries(lambda: (500, "x"), 3, 1.0,
                                                          waits.append)
    assert (used, status, error, waits) == (3, 500, "HTTP 500", [1.0, 1.0])


def test_fetch_job_with_injected_transport(spark):
    def fake_service(url, params, timeout):
        """A made-up archive service: fails for longitudes east of 0, else one day of weather."""
        if params["longitude"] > 0:
            return 503, "unavailable"
        return 200, json.dumps({"daily": {"time": [params["start_date"]],
                                          "temperature_2m_mean": [20.5],
                                          "precipitation_sum": [0.0]}})

    requests = spark.createDataFrame(
        [(-23.625, -46.625, dt.date(2017, 1, 1), dt.date(2017, 3, 31)),
         (10.125, 10.125, dt.date(2017, 1, 1), dt.date(2017, 3, 31))],
        "latitude double, longitude double, start_date date, end_date date")
    got = {r.longitude: r for r in weather_service.fetch_weather(
        requests, fake_service, wait=0.0, concurrency=2).collect()}
    assert got[-46.625].http_status == 200 and got[-46.625].attempts == 1
    assert json.loads(got[-46.625].body)["daily"]["temperature_2m_mean"] == [20.5]
    assert got[10.125].attempts == 3 and got[10.125].error == "HTTP 503"


def test_market_value_correlation_matches_numpy(spark, sf001):
    import numpy as np

    from orderlens.plans import enrich as plan
    from orderlens.sources.tables import read_all

    rows = plan.seller_order_context(read_all(spark, sf001)).collect()
    revenue, close = {}, {}
    for r in rows:
        day = r.order_purchase_timestamp.date()
        revenue[day] = revenue.get(day, 0) + round(r.total_order_value * 100)
        close[day] = r.market_sentiment_on_purchase_date
    days = sorted(revenue)
    expected = np.corrcoef([revenue[d] / 100 for d in days], [close[d] for d in days])[0, 1]
    got = reports.market_value_correlation(spark, sf001).first()
    assert got.n_days == len(days)
    assert abs(got.pearson_r - expected) < 1e-9
