"""CSV exports in and out, on rows built here with awkward text."""

import datetime as dt

from orderlens.settings import MISSING_VALUE_TOKENS
from orderlens.sources import csv_files
from orderlens.storage import new_run_folder


def test_text_csv_round_trip_keeps_text_and_nulls_tokens(spark):
    rows = [("01310", ' delivered', 'say "hi", then go'), ("1310", "Delivered", "two\nlines"),
            ("00001", "NaN", ""), ("12345", None, "  padded  "), ("54321", "null", "N/A")]
    df = spark.createDataFrame(rows, "zip string, status string, note string")
    path = new_run_folder(spark, "test") + "/csv"
    csv_files.write_csv(df, path, single_file=True)
    back = {r.zip: r for r in csv_files.read_text_csv(spark, path, multi_line=True).collect()}
    assert back["01310"].status == " delivered" and back["01310"].note == 'say "hi", then go'
    assert back["1310"].note == "two\nlines"
    assert back["00001"].status is None and back["00001"].note is None
    assert back["12345"].note == "  padded  "
    assert back["54321"].status is None and back["54321"].note is None
    assert set(MISSING_VALUE_TOKENS) >= {"NaN", "null", "N/A", ""}


def test_typed_csv_round_trip_is_exact(spark):
    schema = ("order_id string, order_purchase_timestamp timestamp_ntz, "
              "total_order_value double")
    rows = [("o1", dt.datetime(2017, 1, 2, 3, 4, 5), 0.1 + 0.2),
            ("o2", dt.datetime(2018, 12, 31, 23, 59, 59), 1e-7)]
    df = spark.createDataFrame(rows, schema)
    path = new_run_folder(spark, "test") + "/typed"
    fmt = "yyyy-MM-dd HH:mm:ss'+00:00'"
    csv_files.write_csv(df, path, fmt)
    back = csv_files.read_csv(spark, path, df.schema, fmt)
    assert sorted(back.collect()) == sorted(df.collect())
    text = csv_files.read_text_csv(spark, path).collect()
    assert {r.order_purchase_timestamp for r in text} == {"2017-01-02 03:04:05+00:00",
                                                           "2018-12-31 23:59:59+00:00"}


def test_export_reader_binds_by_header_name(spark):
    df = spark.createDataFrame([("c9", "01001", "x", "u9", "SP", "2017-01-01 00:00:00.000000")],
                               "customer_id string, customer_zip_code_prefix string, "
                               "customer_city string, customer_unique_id string, "
                               "customer_state string, exported_at string")
    path = new_run_folder(spark, "test") + "/customers"
    csv_files.write_csv(df, path, single_file=True)
    got = csv_files.read_export_csv(spark, path, "shop_customers").first()
    assert got.customer_unique_id == "u9" and got.customer_zip_code_prefix == "01001"
    assert got.exported_at.timestamp() == dt.datetime(2017, 1, 1,
                                                      tzinfo=dt.timezone.utc).timestamp()
