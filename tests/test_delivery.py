"""Late deliveries, delivery points, shifted centres and value drivers, on rows made up for the test."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.jobs import enrichment, reports
from orderlens.operators import clean, delivery, regression
from orderlens.plans import enrich as plan

T0 = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)


def _orders(spark, rows):
    """Rows of order, customer, hand-over, delivery and promise."""
    full = [(order, customer, "delivered", "2018-01-01 10:00:00", None, handed, delivered, promised, T0)
            for order, customer, handed, delivered, promised in rows]
    return spark.createDataFrame(full, schemas.SHOP_ORDERS)


def test_late_causes(spark):
    in_time, late, promise = "2018-01-09 23:59:59", "2018-01-11 00:00:00", "2018-01-10 00:00:00"
    orders = _orders(spark, [
        ("seller late", "c", "2018-01-05 00:00:01", late, promise), ("carrier late", "c", "2018-01-05 00:00:00", late, promise),
        ("unknown", "c", "0000-00-00 00:00:00", late, promise), ("in time", "c", "2018-01-06 00:00:00", in_time, promise),
        ("no promise", "c", "2018-01-01 00:00:00", late, None)])
    lines = [(order, item, "p", seller, limit, 1.0, 1.0, T0)
             for order in ("seller late", "carrier late", "unknown", "in time", "no promise")
             for item, seller, limit in ((1, "s", "2018-01-05 00:00:00"), (2, "s", "2018-02-01 00:00:00"), (3, "t", "NaN"))]
    items = clean.clean_order_items(spark.createDataFrame(lines, schemas.ORDER_LINES))
    kept = clean.clean_orders(orders, ("order_estimated_delivery_date", "order_delivered_carrier_date"))
    assert {tuple(r) for r in delivery.late_causes(items, kept).collect()} == {
        ("s", 5, 2, 3, 1, 1, 1), ("t", 5, 0, 3, 0, 0, 3)}


def _points(spark, rows):
    return clean.clean_geolocations(spark.createDataFrame([(*row, T0) for row in rows], schemas.ZIP_POINTS))


def test_delivery_points(spark):
    delivered = "2018-01-10 12:00:00"
    orders = clean.clean_orders(_orders(spark, [
        (order, customer, None, delivered, None) for order, customer in
        [("moved", "m"), ("later", "l"), ("zero", "z"), ("city", "c"), ("lost", "x"), ("stranger", "none")]]))
    before, after = T0, T0 + dt.timedelta(days=30)
    customers = spark.createDataFrame([
        ("m", "u", "11111", "a", "SP", before - dt.timedelta(days=9)), ("m", "u", "22222", "a", "SP", before),
        ("m", "u", "11111", "a", "SP", after), ("l", "u", "22222", "a", "SP", after + dt.timedelta(days=1)),
        ("l", "u", "11111", "a", "SP", after), ("z", "u", "1310", "a", "SP", before),
        ("c", "u", "99999", " SÃO Paulo", "sp", before), ("x", "u", None, None, "SP", before)], schemas.SHOP_CUSTOMERS)
    zips = plan.zip_dimension(_points(spark, [
        ("11111", -1.0, -41.0, "x", "SP"), ("22222", -2.0, -42.0, "sao paulo", "SP"), ("01310", -3.0, -43.0, None, "SP"),
        ("33333", -4.0, -44.0, "São Paulo", "sp"), ("33333", -4.0, -44.0, "São Paulo", "sp")]))
    assert {r.order_id: tuple(r)[2:] for r in delivery.delivery_points(orders, customers, zips).collect()} == {
        "moved": ("prefix", -2.0, -42.0), "later": ("prefix", -1.0, -41.0), "zero": ("leading_zero", -3.0, -43.0),
        "city": ("city", -3.0, -43.0), "lost": ("none", None, None)}


def test_centre_shifts(spark):
    points = _points(spark, [("1", -10.0, -50.0, "x", "SP"), ("1", 10.0, -50.0, "x", "SP"), ("2", -10.0, -50.0, "x", "SP"),
                             ("3", 40.0, 10.0, "x", "SP")])
    customers = spark.createDataFrame([("a", "u", "1", "x", "SP", T0), ("a", "u", "1", "x", "SP", T0),
                                       ("a", "u", "3", "x", "SP", T0), ("b", "u", "2", "x", "SP", T0)], schemas.SHOP_CUSTOMERS)
    orders = clean.clean_orders(_orders(spark, [(str(k), "a", None, "2018-01-10 12:00:00", None) for k in range(3)]))
    rows = {r.zip_code_prefix: r for r in delivery.centre_shifts(points, customers, orders).collect()}
    assert set(rows) == {"1", "3"}
    assert (rows["1"].points, rows["1"].outside_points, rows["1"].latitude, rows["1"].orders) == (2, 1, -10.0, 3)
    assert rows["1"].shift_km == pytest.approx(6371 * np.pi / 18)
    assert (rows["3"].latitude, rows["3"].shift_km, rows["3"].orders) == (None, None, 3)


def test_value_drivers_match_least_squares_with_a_constant_per_group(spark):
    random = np.random.default_rng(2)
    groups = random.integers(0, 6, 80)
    x = random.normal(50, 3, (80, 2))
    y = x @ [2.0, -1.0] + 10 * groups + random.normal(0, 1, 80)
    rows = [(f"g{g}", *map(float, a), float(b)) for g, a, b in zip(groups, x, y)] + [("alone", 9.0, 9.0, 9.0)]
    table = spark.createDataFrame(rows, "seller_id string, a double, b double, y double")
    found = regression.within_groups(table, "y", ["a", "b"], "seller_id").collect()
    design = np.column_stack([x, np.eye(6)[groups]])
    best, left = np.linalg.lstsq(design, y)[:2]
    errors = np.sqrt(left / (80 - 8) * np.diag(np.linalg.inv(design.T @ design)))
    assert np.allclose([r.coefficient for r in found], best[:2]) and np.allclose([r.std_error for r in found], errors[:2])
    assert {(r.rows, r.sellers) for r in found} == {(81, 7)}
    same = regression.within_groups(table.withColumn("b", F.col("a") * 2), "y", ["a", "b"], "seller_id")
    assert {(r.coefficient, r.std_error) for r in same.collect()} == {(None, None)}
    assert regression.within_groups(table.limit(0), "y", ["a"], "seller_id").first().coefficient is None


def test_jobs_cover_all_orders(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    pairs = enrichment.join_items_orders(spark, folder).select("order_id", "seller_id").distinct().count()
    causes = reports.late_delivery_causes(spark, folder)
    assert causes.agg(F.sum("orders")).first()[0] == pairs
    assert causes.where("late != late_by_seller + late_by_carrier + late_unknown").count() == 0
    points = reports.delivery_point_per_order(spark, folder)
    assert points.count() == points.select("order_id").distinct().count() > 0
    assert {r.driver for r in reports.order_value_drivers(spark, folder).collect()} >= {"delivery_date_mean_temp"}
    assert reports.zip_location_shift(spark, folder).where("outside_points = 0").count() == 0
