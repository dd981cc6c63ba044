"""Data-quality jobs over the raw tables, the clean tables and the enriched result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import clean, quality
from orderlens.operators import orders as ops
from orderlens.plans import enrich as plan
from orderlens.plans.run import run_enrichment
from orderlens.schemas import ENRICHED_COLUMNS
from orderlens.sources.tables import read_all, read_table
from orderlens.storage import new_run_folder, write_and_read

# Plausible ranges of the enriched columns: (column, low, high, low bound exclusive).
ENRICHED_RANGES = (
    ("total_order_value", 0.0, None, True),
    ("delivery_location_latitude", -34.0, 6.0, False),
    ("delivery_location_longitude", -74.0, -34.0, False),
    ("market_sentiment_on_purchase_date", 500.0, 10000.0, False),
    ("delivery_date_mean_temp", -10.0, 45.0, False),
    ("delivery_date_precipitation_sum", 0.0, 500.0, False),
)

RAW_NOT_NULL = (
    ("shop_orders", ("order_id", "customer_id", "order_purchase_timestamp",
                     "order_delivered_customer_date")),
    ("order_lines", ("order_id", "order_item_id", "seller_id", "price")),
    ("shop_customers", ("customer_zip_code_prefix",)),
    ("zip_points", ("geolocation_lat", "geolocation_lng")),
)


def dq_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls in the keys and critical columns of the raw order tables."""
    parts = [quality.not_null(read_table(spark, folder, t), cols, f"{t}.")
             for t, cols in RAW_NOT_NULL]
    return quality.union_checks(*parts)


def dq_value_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows outside plausible ranges, per checked column."""
    return quality.value_ranges(plan.seller_order_context(read_all(spark, folder)),
                                ENRICHED_RANGES)


def dq_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the located totals and the enriched result against [1, raw line rows]."""
    raw = read_all(spark, folder)
    tables = plan.clean_tables(raw)
    located = plan.located_totals(tables, plan.zip_dimension(tables.geolocations))
    limit = raw.order_lines.select(F.count(F.lit(1))).scalar()
    return quality.row_count(located, "order_seller_geo", 1, limit).unionByName(
        quality.row_count(plan.seller_order_context(raw), "seller_order_context", 1, limit))


def _referential(raw, tables, sellers: DataFrame) -> list[DataFrame]:
    centroids = ops.zip_centroids(tables.geolocations)
    return [
        quality.orphans(tables.items, sellers, "seller_id", "seller_id",
                        "order_lines.seller_id"),
        quality.orphans(tables.orders, tables.customers, "customer_id", "customer_id",
                        "shop_orders.customer_id"),
        quality.orphans(tables.customers, centroids, "customer_zip_code_prefix",
                        "zip_code_prefix", "shop_customers.customer_zip_code_prefix"),
    ]


def dq_referential(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan references among clean lines, orders, sellers, customers and zip centroids."""
    raw = read_all(spark, folder)
    tables = plan.clean_tables(raw)
    sellers = clean.clean_sellers(raw.shop_sellers)
    seller_part, customer_part, zip_part = _referential(raw, tables, sellers)
    order_part = quality.orphans(tables.items, raw.shop_orders, "order_id", "order_id",
                                 "order_lines.order_id")
    return quality.union_checks(seller_part, order_part, customer_part, zip_part)


def dq_unique_key(spark: SparkSession, folder: str) -> DataFrame:
    """Key values held by more than one row in the enriched result and clean customers."""
    raw = read_all(spark, folder)
    result = plan.seller_order_context(raw)
    customers = clean.clean_customers(raw.shop_customers)
    return quality.union_checks(
        quality.unique_key(result, ["order_id"], "seller_order_context:order_id"),
        quality.unique_key(result, ["order_id", "seller_id"],
                           "seller_order_context:order_id,seller_id"),
        quality.unique_key(customers, ["customer_id"], "clean_customers:customer_id"),
    )


def data_quality_report(spark: SparkSession, folder: str,
                        raise_on_failure: bool = False) -> DataFrame:
    """Every documented check on the enriched result and the clean inputs, one row per check.

    The enrichment runs once and publishes its result; the checks read that table. Failed checks
    are logged as alerts, and fail the run when ``raise_on_failure`` is set.
    """
    raw = read_all(spark, folder)
    run_folder = new_run_folder(spark, "data_quality")
    result = run_enrichment(spark, raw, run_folder).result
    tables = plan.clean_tables(raw)
    report = quality.union_checks(
        quality.not_null(result, ENRICHED_COLUMNS),
        quality.value_ranges(result, ENRICHED_RANGES),
        quality.row_count(result, "seller_order_context", 1),
        *_referential(raw, tables, clean.clean_sellers(raw.shop_sellers)),
        quality.unique_key(result, ["order_id", "seller_id"], "order_id,seller_id"),
    )
    report = write_and_read(report, f"{run_folder}/quality_report")
    quality.alert_failures(report, raise_on_failure)
    return report


def dq_weather_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Weather of the enriched rows against what each grid cell and calendar month leads to expect."""
    run = run_enrichment(spark, read_all(spark, folder), new_run_folder(spark, "weather_quality"))
    return quality.weather_by_location(run.result,
                                       quality.weather_bounds(run.dimensions.weather_daily))
