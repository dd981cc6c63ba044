"""Enrichment jobs: located totals, the enriched result and its variants, and their parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.time import local_to_utc
from orderlens.operators import clean
from orderlens.operators import orders as ops
from orderlens.plans import enrich as plan
from orderlens.plans import losses
from orderlens.plans.run import run_enrichment
from orderlens.sources.tables import read_all, read_table
from orderlens.sources.weather_store import WeatherStore
from orderlens.storage import new_run_folder, write_and_read


def _tables(spark: SparkSession, folder: str):
    raw = read_all(spark, folder)
    return raw, plan.clean_tables(raw)


def order_seller_geo(spark: SparkSession, folder: str) -> DataFrame:
    """What each seller sold in each delivered order, with the delivery centroid (local times)."""
    _, tables = _tables(spark, folder)
    return plan.located_totals(tables, plan.zip_dimension(tables.geolocations))


def seller_order_context(spark: SparkSession, folder: str, weather_store: str | None = None) -> DataFrame:
    """The enrichment job: publishes dimensions, the result and a row audit; returns the result.

    With ``weather_store`` the weather fetched into that folder is used where the responses have none.
    """
    fetched = None if weather_store is None else WeatherStore(spark, weather_store).days()
    run = run_enrichment(spark, read_all(spark, folder), new_run_folder(spark, "enrichment"),
                         fetched_weather=fetched)
    return run.result


def enrich_orders_encounter(spark: SparkSession, folder: str) -> DataFrame:
    """The enrichment with the close forward-filled over days in order of first appearance."""
    run = run_enrichment(spark, read_all(spark, folder), new_run_folder(spark, "enrichment"),
                         plan.EnrichOptions(fill="encounter"))
    return run.result


def seller_order_context_local_days(spark: SparkSession, folder: str) -> DataFrame:
    """The enrichment with close and weather looked up by local calendar day."""
    run = run_enrichment(spark, read_all(spark, folder), new_run_folder(spark, "enrichment"),
                         plan.EnrichOptions(date_basis="local"))
    return run.result


def clean_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The row audit that the enrichment job records beside its result."""
    run = run_enrichment(spark, read_all(spark, folder), new_run_folder(spark, "enrichment"))
    return run.row_audit


def ordered_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The three smallest rows of the enriched result in key order."""
    result = plan.seller_order_context(read_all(spark, folder))
    return result.orderBy("order_id", "seller_id", "delivery_location_latitude",
                          "delivery_location_longitude").limit(3)


def zip_centroid(spark: SparkSession, folder: str) -> DataFrame:
    """Mean point and point count of each clean zip prefix."""
    geos = clean.clean_geolocations(read_table(spark, folder, "zip_points"))
    return ops.zip_centroids(geos)


def zip_first_label(spark: SparkSession, folder: str) -> DataFrame:
    """First city and first non-null state per clean zip prefix."""
    geos = clean.clean_geolocations(read_table(spark, folder, "zip_points"))
    return ops.zip_first_labels(geos)


def zip_geo_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The zip dimension (centroid, labels, point count), written as a table and read back."""
    geos = clean.clean_geolocations(read_table(spark, folder, "zip_points"))
    return write_and_read(plan.zip_dimension(geos),
                          new_run_folder(spark, "zip_geo_dimension") + "/zip_dimension")


def item_total(spark: SparkSession, folder: str) -> DataFrame:
    """Value of each clean order line."""
    return ops.item_totals(clean.clean_order_items(read_table(spark, folder, "order_lines")))


def join_items_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines with their clean delivered order's customer and local times."""
    _, tables = _tables(spark, folder)
    return ops.join_items_orders(tables.items, tables.orders)


def order_seller_total(spark: SparkSession, folder: str) -> DataFrame:
    """Exact total per delivered order and seller."""
    _, tables = _tables(spark, folder)
    return ops.order_seller_totals(ops.join_items_orders(tables.items, tables.orders))


def join_customer_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Order-seller totals with the zip prefix of every matching customer row."""
    _, tables = _tables(spark, folder)
    totals = ops.order_seller_totals(ops.join_items_orders(tables.items, tables.orders))
    return ops.attach_customer_zip(totals, tables.customers).select(
        "order_id", "seller_id", "customer_id", "customer_zip_code_prefix")


def join_zip_centroid(spark: SparkSession, folder: str) -> DataFrame:
    """Order-seller-customer rows with the centroid of the customer's exact zip prefix."""
    _, tables = _tables(spark, folder)
    totals = ops.order_seller_totals(ops.join_items_orders(tables.items, tables.orders))
    with_zip = ops.attach_customer_zip(totals, tables.customers)
    located = ops.attach_zip_centroid(with_zip, ops.zip_centroids(tables.geolocations))
    return located.select("order_id", "seller_id", "customer_id", "customer_zip_code_prefix",
                          "latitude", "longitude")


def localize_to_utc(spark: SparkSession, folder: str) -> DataFrame:
    """Clean orders' local purchase and delivery times in UTC; null in a gap or an overlap."""
    orders = clean.clean_orders(read_table(spark, folder, "shop_orders"))
    return orders.select("order_id",
                         local_to_utc("order_purchase_timestamp").alias("purchase_utc"),
                         local_to_utc("order_delivered_customer_date").alias("delivered_utc"))


def utc_date_key(spark: SparkSession, folder: str) -> DataFrame:
    """UTC purchase and delivery days of clean orders whose both times convert."""
    return localize_to_utc(spark, folder).na.drop(subset=["purchase_utc", "delivered_utc"]) \
        .select("order_id", F.col("purchase_utc").cast("date").alias("purchase_date"),
                F.col("delivered_utc").cast("date").alias("delivery_date"))


def utc_facts(spark: SparkSession, folder: str,
              options: plan.EnrichOptions = plan.EnrichOptions()) -> DataFrame:
    """Located totals that survive the UTC conversion, with their lookup days."""
    _, tables = _tables(spark, folder)
    located = plan.located_totals(tables, plan.zip_dimension(tables.geolocations))
    return plan.utc_facts(located, options)


def delivery_shift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per local delivery month: rows, rows whose UTC delivery day differs, and their share."""
    facts = utc_facts(spark, folder)
    shifted = F.col("delivery_date") != F.col("delivery_local_date")
    return (
        facts.groupBy(F.trunc("delivery_local_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(shifted).alias("shifted"))
        .withColumn("share", F.col("shifted") / F.col("rows"))
    )


def enrichment_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered order-seller pairs missing from the enriched result, with reason and lost value,
    stored beside the result of the same run."""
    raw, tables = _tables(spark, folder)
    run_folder = new_run_folder(spark, "enrichment")
    run = run_enrichment(spark, raw, run_folder)
    return write_and_read(losses.enrichment_losses(tables, run.dimensions), f"{run_folder}/losses")
