"""The whole enrichment on rows made up for the test, with the result worked out by hand."""

import datetime as dt
import json
from collections import Counter

import pytest

from orderlens import schemas
from orderlens.plans.enrich import EnrichOptions
from orderlens.plans.run import run_enrichment
from orderlens.sources.tables import RawTables
from orderlens.storage import new_run_folder

T0 = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)
LATER = T0 + dt.timedelta(days=1)

# Local purchase and delivery times of each order.
ORDERS = {
    "a": ("2017-05-02 10:00:00", "2017-05-05 22:30:00"),  # delivered on the next day in UTC
    "b": ("2017-10-15 00:30:00", "2017-10-18 12:00:00"),  # a time that the clock change skips
    "c": ("2017-08-02 12:00:00", "2017-08-05 12:00:00"),  # 90 days after the last quote
    "d": ("2017-08-03 12:00:00", "2017-08-05 12:00:00"),  # 91 days after it
    "e": ("2017-05-04 12:00:00", "2017-05-08 12:00:00"),  # no temperature on that day
    "f": ("2017-05-04 12:00:00", "2017-05-05 12:00:00"),
    "g": ("2017-05-03 12:00:00", "2017-05-05 12:00:00"),
    "h": ("2017-05-03 22:00:00", "2017-05-05 12:00:00"),  # bought on the next day in UTC
}
WEATHER = {"2017-05-05": (20.0, 1.0), "2017-05-06": (21.0, 2.0), "2017-05-08": (None, 0.0),
           "2017-08-05": (15.0, 0.0), "2017-10-18": (30.0, 0.0)}


@pytest.fixture(scope="module")
def raw(spark):
    def line(order, item, price, freight, exported=T0):
        return order, item, "p", "s", "2017-05-03 10:00:00", price, freight, exported

    body = json.dumps({"daily": {"time": list(WEATHER),
                                 "temperature_2m_mean": [t for t, _ in WEATHER.values()],
                                 "precipitation_sum": [p for _, p in WEATHER.values()]}})
    rows = {
        "shop_orders": [(order, "twice" if order == "a" else "once", "delivered", bought, bought, bought,
                         delivered, delivered, T0) for order, (bought, delivered) in ORDERS.items()],
        # Order a: two whole lines, one without freight, and a later export of the first.
        "order_lines": [line("a", 1, 10.0, 1.5), line("a", 2, 5.0, 0.25), line("a", 3, 99.0, None),
                        line("a", 1, 77.0, 1.5, LATER)] + [line(o, 1, 10.0, 1.5) for o in "bcdefgh"],
        "shop_customers": [("once", "u", "00001", "x", "SP", T0), ("twice", "v", "00001", "x", "SP", T0),
                           ("twice", "v", "00001", "x", "SP", LATER)],
        "shop_sellers": [("s", "00001", "x", "SP", T0)],
        "zip_points": [("00001", -23.5, -46.5, "x", "SP", T0), ("00001", -23.7, -46.7, "x", "SP", T0)],
        "index_quotes": [(ticker, dt.date(2017, 5, day), *[close] * 4, 1, T0) for ticker, day, close in
                         [("^GSPC", 1, 100.0), ("^GSPC", 4, 104.0), ("OTHER", 2, 999.0)]],
        "weather_responses": [("r", -23.625, -46.625, dt.date(2017, 4, 1), dt.date(2017, 12, 31),
                               "America/Sao_Paulo", T0, 1, 200, body)],
    }
    return RawTables(**{name: spark.createDataFrame(rows[name], schema)
                        for name, schema in schemas.BY_TABLE.items()})


# Order, value, close, temperature and rain; order a counts twice, as its customer is listed twice.
EXPECTED = {
    "utc": (EnrichOptions(), {
        ("a", 16.75, 100.0, 21.0, 2.0): 2, ("c", 11.5, 104.0, 15.0, 0.0): 1,
        ("f", 11.5, 104.0, 20.0, 1.0): 1, ("g", 11.5, 100.0, 20.0, 1.0): 1,
        ("h", 11.5, 104.0, 20.0, 1.0): 1}),
    "local": (EnrichOptions(date_basis="local"), {
        ("a", 16.75, 100.0, 20.0, 1.0): 2, ("c", 11.5, 104.0, 15.0, 0.0): 1,
        ("f", 11.5, 104.0, 20.0, 1.0): 1, ("g", 11.5, 100.0, 20.0, 1.0): 1,
        ("h", 11.5, 100.0, 20.0, 1.0): 1}),
    # Days are met in the order of a, c, d, e, g: May 4 (order e) is the first with a quote, and
    # May 3 (order g), met after it, takes over its close.
    "encounter": (EnrichOptions(fill="encounter"), {
        ("f", 11.5, 104.0, 20.0, 1.0): 1, ("g", 11.5, 104.0, 20.0, 1.0): 1,
        ("h", 11.5, 104.0, 20.0, 1.0): 1}),
}


@pytest.mark.parametrize("variant", EXPECTED)
def test_enriched_rows(spark, raw, variant):
    options, expected = EXPECTED[variant]
    run = run_enrichment(spark, raw, new_run_folder(spark, "test"), options)
    rows = run.result.collect()
    assert Counter((r.order_id, r.total_order_value, r.market_sentiment_on_purchase_date,
                    r.delivery_date_mean_temp, r.delivery_date_precipitation_sum) for r in rows) == expected
    assert {(round(r.delivery_location_latitude, 9), round(r.delivery_location_longitude, 9))
            for r in rows} == {(-23.6, -46.6)}
    for r in rows:
        if r.order_id == "a":
            assert r.order_purchase_timestamp == dt.datetime(2017, 5, 2, 13)
            assert r.order_delivered_customer_date == dt.datetime(2017, 5, 6, 1, 30)
    assert {(r.table_name, r.rows_in, r.rows_out) for r in run.row_audit.collect()} == {
        ("shop_orders", 8, 8), ("order_lines", 11, 10), ("shop_customers", 3, 3), ("shop_sellers", 1, 1),
        ("zip_points", 2, 2)}
