"""Declared schemas of the raw export tables, bound by column name."""

from pyspark.sql.types import (
    DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SHOP_ORDERS = _schema(
    ("order_id", StringType()),
    ("customer_id", StringType()),
    ("order_status", StringType()),
    ("order_purchase_timestamp", StringType()),
    ("order_approved_at", StringType()),
    ("order_delivered_carrier_date", StringType()),
    ("order_delivered_customer_date", StringType()),
    ("order_estimated_delivery_date", StringType()),
    ("exported_at", TimestampType()),
)

ORDER_LINES = _schema(
    ("order_id", StringType()),
    ("order_item_id", IntegerType()),
    ("product_id", StringType()),
    ("seller_id", StringType()),
    ("shipping_limit_date", StringType()),
    ("price", DoubleType()),
    ("freight_value", DoubleType()),
    ("exported_at", TimestampType()),
)

SHOP_CUSTOMERS = _schema(
    ("customer_id", StringType()),
    ("customer_unique_id", StringType()),
    ("customer_zip_code_prefix", StringType()),
    ("customer_city", StringType()),
    ("customer_state", StringType()),
    ("exported_at", TimestampType()),
)

SHOP_SELLERS = _schema(
    ("seller_id", StringType()),
    ("seller_zip_code_prefix", StringType()),
    ("seller_city", StringType()),
    ("seller_state", StringType()),
    ("exported_at", TimestampType()),
)

ZIP_POINTS = _schema(
    ("geolocation_zip_code_prefix", StringType()),
    ("geolocation_lat", DoubleType()),
    ("geolocation_lng", DoubleType()),
    ("geolocation_city", StringType()),
    ("geolocation_state", StringType()),
    ("exported_at", TimestampType()),
)

INDEX_QUOTES = _schema(
    ("ticker", StringType()),
    ("quote_date", DateType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
    ("fetched_at", TimestampType()),
)

WEATHER_RESPONSES = _schema(
    ("request_id", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("timezone", StringType()),
    ("fetched_at", TimestampType()),
    ("attempt", IntegerType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

BY_TABLE = {
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "shop_customers": SHOP_CUSTOMERS,
    "shop_sellers": SHOP_SELLERS,
    "zip_points": ZIP_POINTS,
    "index_quotes": INDEX_QUOTES,
    "weather_responses": WEATHER_RESPONSES,
}

# Column order of the enriched result.
ENRICHED_COLUMNS = (
    "order_id",
    "seller_id",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "total_order_value",
    "market_sentiment_on_purchase_date",
    "delivery_location_latitude",
    "delivery_location_longitude",
    "delivery_date_mean_temp",
    "delivery_date_precipitation_sum",
)

LOCATED_COLUMNS = (
    "order_id",
    "seller_id",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "total_order_value",
    "delivery_location_latitude",
    "delivery_location_longitude",
)
