"""Analytic reports over the enriched result and the clean order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import clean, delivery, estimates, regression, sellers
from orderlens.operators import orders as ops
from orderlens.operators.orders import MONEY
from orderlens.plans import enrich as plan
from orderlens.sources.tables import read_all, read_table

# Scale wide enough for quotes (4 decimals) and weather measures (1 decimal) to sum exactly.
MEASURE = "decimal(38,10)"


def _exact_sum(col: str):
    return F.sum(F.col(col).cast(MONEY)).cast("double")


def _exact_mean(col: str):
    return F.sum(F.col(col).cast(MEASURE)).cast("double") / F.count(F.col(col))


def seller_monthly_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller and UTC purchase month: orders, rows, exact revenue and mean context."""
    result = plan.seller_order_context(read_all(spark, folder))
    return (
        result.groupBy("seller_id",
                       F.trunc(F.col("order_purchase_timestamp").cast("date"), "month")
                       .alias("month"))
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("rows"),
            _exact_sum("total_order_value").alias("revenue"),
            _exact_mean("market_sentiment_on_purchase_date").alias("mean_close"),
            _exact_mean("delivery_date_mean_temp").alias("mean_temp"),
            _exact_mean("delivery_date_precipitation_sum").alias("mean_precipitation"),
        )
    )


def seller_weather_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: rows and mean order value delivered on wet days against dry days."""
    result = plan.seller_order_context(read_all(spark, folder))
    wet = F.col("delivery_date_precipitation_sum") > 0
    value = F.col("total_order_value").cast(MONEY)

    def mean_when(cond):
        return (F.sum(F.when(cond, value)).cast("double")
                / F.count(F.when(cond, F.lit(1))))

    return result.groupBy("seller_id").agg(
        F.count_if(wet).alias("wet_rows"),
        F.count_if(~wet).alias("dry_rows"),
        mean_when(wet).alias("wet_mean_value"),
        mean_when(~wet).alias("dry_mean_value"),
    )


def market_value_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation between daily order value and the index close over purchase days."""
    result = plan.seller_order_context(read_all(spark, folder))
    daily = result.groupBy(F.col("order_purchase_timestamp").cast("date").alias("day")).agg(
        _exact_sum("total_order_value").alias("revenue"),
        F.max("market_sentiment_on_purchase_date").alias("close"),
    )
    stats = daily.agg(
        F.count(F.lit(1)).alias("n_days"),
        F.corr("revenue", "close").alias("r"),
        F.stddev_pop("revenue").alias("sd_rev"),
        F.stddev_pop("close").alias("sd_close"),
    )
    varies = (F.col("n_days") >= 2) & (F.col("sd_rev") > 0) & (F.col("sd_close") > 0)
    return stats.select("n_days", F.when(varies, F.col("r")).alias("pearson_r"))


def _order_seller_totals(spark: SparkSession, folder: str):
    raw = read_all(spark, folder)
    tables = plan.clean_tables(raw)
    return tables, ops.order_seller_totals(ops.join_items_orders(tables.items, tables.orders))


def approx_distinct_customers_per_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers (people, not per-order ids) of each seller."""
    tables, totals = _order_seller_totals(spark, folder)
    people = tables.customers.select("customer_id", "customer_unique_id")
    joined = totals.select("seller_id", "customer_id").join(people, "customer_id", "left")
    return estimates.distinct_per_group(joined, "seller_id", "customer_unique_id").select(
        "seller_id", F.col("estimate").cast("bigint").alias("est_customers"))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order-seller totals."""
    _, totals = _order_seller_totals(spark, folder)
    return estimates.quantiles(totals, "total_order_value", (0.5, 0.9, 0.99))


def approx_top_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten sellers with the most clean order lines, with their counts."""
    items = clean.clean_order_items(read_table(spark, folder, "order_lines"))
    return estimates.top_groups(items, "seller_id", 10).select(
        "seller_id", F.col("n").alias("est_lines"))


def seller_delivery_promise(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller and local purchase month: delivered orders, mean delivery days, late share."""
    orders = clean.clean_orders(read_table(spark, folder, "shop_orders"),
                                extra=("order_estimated_delivery_date",))
    items = clean.clean_order_items(read_table(spark, folder, "order_lines"))
    return delivery.seller_delivery_promise(orders, items)


def customer_repeat_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Per person behind the per-order customer ids: orders, sellers, value, first and last
    purchase, and whether they bought more than once."""
    tables, totals = _order_seller_totals(spark, folder)
    return delivery.repeat_buyers(totals, tables.customers)


def state_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, rows and revenue of the enriched rows per customer state and UTC purchase month."""
    raw = read_all(spark, folder)
    return sellers.state_monthly_revenue(
        plan.seller_order_context(raw), clean.clean_orders(raw.shop_orders),
        clean.first_export_per_customer(raw.shop_customers))


def seller_cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers by month of their first delivered sale, and how many sell in each later month."""
    _, totals = _order_seller_totals(spark, folder)
    return sellers.cohort_activity(totals)


def seller_delivery_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: how far its delivered lines travel to the customer, and their mean freight."""
    raw = read_all(spark, folder)
    tables = plan.clean_tables(raw)
    return sellers.delivery_distance(
        ops.join_items_orders(tables.items, tables.orders), clean.clean_sellers(raw.shop_sellers),
        clean.first_export_per_customer(raw.shop_customers), ops.zip_centroids(tables.geolocations))


def late_delivery_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: late deliveries caused by the seller's late hand-over, and by the carrier."""
    raw = read_all(spark, folder)
    orders = clean.clean_orders(raw.shop_orders, ("order_estimated_delivery_date", "order_delivered_carrier_date"))
    return delivery.late_causes(clean.clean_order_items(raw.order_lines), orders)


def delivery_point_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """One delivery point per delivered order: the address valid at delivery, by prefix or by city."""
    raw = read_all(spark, folder)
    return delivery.delivery_points(clean.clean_orders(raw.shop_orders), raw.shop_customers,
                                    plan.zip_dimension(clean.clean_geolocations(raw.zip_points)))


def zip_location_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Zip prefixes whose centre is pulled away by geocoder points abroad, and the orders affected."""
    tables = plan.clean_tables(read_all(spark, folder))
    return delivery.centre_shifts(tables.geolocations, tables.customers, tables.orders)


def order_value_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """How order value moves with the index close, temperature and rain together, within sellers."""
    result = plan.seller_order_context(read_all(spark, folder))
    return regression.within_groups(result, "total_order_value", [
        "market_sentiment_on_purchase_date", "delivery_date_mean_temp", "delivery_date_precipitation_sum"], "seller_id")
