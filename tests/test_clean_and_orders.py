"""Cleaning and order operators on small rows built here (ids and values are made up)."""

import datetime as dt

from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.operators import clean, orders

T0 = dt.datetime(2017, 1, 1, 12, 0, tzinfo=dt.timezone.utc)


def _orders(spark, rows):
    return spark.createDataFrame(rows, schemas.SHOP_ORDERS)


def _order(oid, status="delivered", exported=T0, customer="c1",
           purchase="2017-05-01 10:00:00", delivered="2017-05-05 10:00:00"):
    return (oid, customer, status, purchase, None, None, delivered, None, exported)


def test_filters_run_before_dedup(spark):
    later = T0 + dt.timedelta(days=3)
    rows = [_order("o1", "canceled", T0), _order("o1", "delivered", later),
            _order("o2", "Delivered"), _order("o3", " delivered"),
            _order("o4", purchase="18/03/2017 14:22"), _order("o5", delivered=None),
            _order("o6", customer=None)]
    got = {r.order_id: r for r in clean.clean_orders(_orders(spark, rows)).collect()}
    assert set(got) == {"o1", "o6"}
    assert got["o1"].exported_at.timestamp() == later.timestamp()
    assert got["o1"].order_purchase_timestamp == dt.datetime(2017, 5, 1, 10, 0)


def test_dedup_ties_break_on_delivery_time(spark):
    rows = [_order("o1", delivered="2017-05-06 10:00:00"), _order("o1"),
            _order("o1", delivered="2017-05-06 10:00:00")]
    got = clean.clean_orders(_orders(spark, rows)).collect()
    assert len(got) == 1 and got[0].order_delivered_customer_date == dt.datetime(2017, 5, 5, 10)


def _lines(spark, rows):
    return spark.createDataFrame(rows, schemas.ORDER_LINES)


def _line(oid, item, seller, price, freight, exported=T0, product="p1"):
    return (oid, item, product, seller, "2017-05-02 00:00:00", price, freight, exported)


def test_order_seller_totals_skip_lines_without_freight(spark):
    items = clean.clean_order_items(_lines(spark, [
        _line("o1", 1, "s1", 10.0, 2.0), _line("o1", 2, "s1", 5.0, None),
        _line("o2", 1, "s1", 5.0, None), _line("o3", 1, "s1", 0.10, 0.20),
        _line("o3", 2, "s2", 1.0, 1.0), _line("o4", 1, "s1", float("nan"), 1.0),
        _line("o4", 2, None, 3.0, 1.0)]))
    ords = clean.clean_orders(_orders(spark, [_order("o1"), _order("o2"), _order("o3"),
                                              _order("o4"), _order("o5", customer=None)]))
    totals = orders.order_seller_totals(orders.join_items_orders(items, ords))
    got = {(r.order_id, r.seller_id): r.total_order_value for r in totals.collect()}
    assert got == {("o1", "s1"): 12.0, ("o2", "s1"): 0.0, ("o3", "s1"): 0.3, ("o3", "s2"): 2.0}


def test_centroid_labels_and_ranges(spark):
    rows = [("01001", -10.0, -40.0, " São Paulo ", None, T0),
            ("01001", -10.0, -40.0, "x", "SP", T0 + dt.timedelta(days=1)),
            ("01001", -13.0, -40.0, None, "RJ", T0 + dt.timedelta(days=2)),
            ("02002", 90.0001, 0.0, "a", "SP", T0), ("02002", float("nan"), 0.0, "a", "SP", T0),
            (None, 1.0, 1.0, "a", "SP", T0), ("03003", 90.0, 180.0, None, None, T0)]
    geos = clean.clean_geolocations(spark.createDataFrame(rows, schemas.ZIP_POINTS))
    dim = orders.zip_centroids(geos, with_labels=True)
    got = {r.zip_code_prefix: r for r in dim.collect()}
    assert set(got) == {"01001", "03003"}
    assert got["01001"].latitude == -11.0 and got["01001"].n_points == 3
    assert got["01001"].city == "sao paulo" and got["01001"].state == "SP"
    assert got["03003"].city == "nan" and got["03003"].state is None


def test_located_totals_joins(spark):
    items = clean.clean_order_items(_lines(spark, [
        _line("o1", 1, "s1", 10.0, 2.0), _line("o1", 2, "s2", 1.0, 1.0),
        _line("o2", 1, "s1", 4.0, 1.0)]))
    ords = clean.clean_orders(_orders(spark, [_order("o1", customer="c1"),
                                              _order("o2", customer="c2")]))
    customers = spark.createDataFrame(
        [("c1", "u1", "01310", "x", "SP", T0), ("c1", "u1", "01310", "x", "SP", T0),
         ("c2", "u2", "1310", "y", "SP", T0)], schemas.SHOP_CUSTOMERS)
    cents = spark.createDataFrame([("01310", -23.5, -46.6, 1)],
                                  "zip_code_prefix string, latitude double, longitude double, "
                                  "n_points bigint")
    got = orders.located_totals(items, ords, clean.clean_customers(customers), cents).collect()
    # c1 is listed twice, so each of its order-seller rows doubles; '1310' is not '01310'.
    assert sorted((r.order_id, r.seller_id) for r in got) == [
        ("o1", "s1"), ("o1", "s1"), ("o1", "s2"), ("o1", "s2")]


def test_recipes_by_signature(spark):
    assert clean.recipe_name(["seller_zip_code_prefix", "order_id", "order_item_id"]) == "sellers"
    assert clean.recipe_name(["order_id", "order_item_id", "order_status"]) == "order_items"
    assert clean.recipe_name(["order_status"]) == "orders"
    assert clean.recipe_name(["geolocation_zip_code_prefix"]) == "geolocations"
    other = spark.createDataFrame([(1, "a")], "x int, y string")
    name, same = clean.clean_by_schema(other)
    assert name == "none" and same.collect() == other.collect()


def test_zip_prefix_text_survives(spark):
    customers = spark.createDataFrame([("c1", "u1", "01001", None, None, T0)],
                                      schemas.SHOP_CUSTOMERS)
    assert clean.clean_customers(customers).first().customer_zip_code_prefix == "01001"
    assert clean.clean_customers(customers.withColumn(
        "customer_zip_code_prefix", F.lit(None).cast("string"))).count() == 0


def test_nan_freight_counts_as_missing(spark):
    items = clean.clean_order_items(_lines(spark, [_line("o1", 1, "s1", 5.0, float("nan")),
                                                   _line("o1", 2, "s1", 2.0, 1.0)]))
    ords = clean.clean_orders(_orders(spark, [_order("o1")]))
    totals = orders.order_seller_totals(orders.join_items_orders(items, ords)).collect()
    assert [(r.order_id, r.total_order_value) for r in totals] == [("o1", 3.0)]


def test_rejects_count_copies_and_reasons(spark):
    later = T0 + dt.timedelta(days=1)
    rows = ([_order("o1")] * 5 + [_order("o1", exported=later)]
            + [_order("o2", "canceled"), _order("o2", purchase="bad"), _order(None)]
            + [_order("o3", delivered="2017-02-30 10:00:00")])
    raw = _orders(spark, rows)
    rejects = clean.order_rejects(raw).collect()
    got = sorted((r.row_key, r.reason) for r in rejects)
    assert got == [("", "missing_id"), ("o1", "duplicate"), ("o1", "duplicate"),
                   ("o1", "duplicate"), ("o1", "duplicate"), ("o1", "duplicate"),
                   ("o2", "bad_purchase_time"), ("o2", "not_delivered"),
                   ("o3", "bad_delivery_time")]
    assert clean.clean_orders(raw).count() + len(rejects) == raw.count()
