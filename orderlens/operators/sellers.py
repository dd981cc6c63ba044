"""Sales reports: revenue per customer state, seller cohorts, and how far sellers deliver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.geo import great_circle_km
from orderlens.functions.time import local_to_utc
from orderlens.operators.orders import MONEY, money


def state_monthly_revenue(result: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, rows and exact revenue of the enriched rows per customer state and purchase month.

    ``orders`` holds one row per order and ``customers`` one per customer id. Rows are summed per
    order before the joins; an order without a known customer or state counts under a null state.
    """
    month = F.trunc(F.col("order_purchase_timestamp").cast("date"), "month")
    per_order = result.groupBy("order_id", month.alias("month")).agg(
        F.count("*").alias("rows"), F.sum(F.col("total_order_value").cast(MONEY)).alias("revenue"))
    return (per_order.join(orders.select("order_id", "customer_id"), "order_id", "left")
            .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
            .groupBy("customer_state", "month")
            .agg(F.count("*").alias("orders"), F.sum("rows").alias("rows"),
                 F.sum("revenue").cast("double").alias("revenue")))


def cohort_activity(totals: DataFrame) -> DataFrame:
    """Sellers by the month of their first sale, and how many of them sell in each later month.

    ``totals`` holds order-seller totals with local purchase times; a sale whose time was skipped
    or repeated by a clock change has no UTC month and does not count. Every later month up to the
    last one with any sale is listed, also when nobody of the cohort sells in it.
    """
    sold = F.trunc(local_to_utc("order_purchase_timestamp").cast("date"), "month")
    months = totals.select("seller_id", sold.alias("month")).where("month IS NOT NULL").distinct()
    sellers = months.groupBy("seller_id").agg(
        F.min("month").alias("cohort_month"), F.collect_set("month").alias("months"))
    sizes = sellers.groupBy("cohort_month").agg(F.count("*").alias("cohort_sellers"))
    active = (sellers.select("cohort_month", F.explode("months").alias("activity_month"))
              .groupBy("cohort_month", "activity_month").agg(F.count("*").alias("active_sellers")))
    last = months.select(F.max("month")).scalar()
    later = F.when(F.col("cohort_month") < last, F.sequence(
        F.add_months("cohort_month", 1), last, F.expr("interval 1 month")))
    grid = sizes.select("cohort_month", F.explode(later).alias("activity_month"), "cohort_sellers")
    return grid.join(active, ["cohort_month", "activity_month"], "left").select(
        "cohort_month", "activity_month", "cohort_sellers",
        F.coalesce("active_sellers", F.lit(0)).cast("long").alias("active_sellers"))


def delivery_distance(lines: DataFrame, sellers: DataFrame, customers: DataFrame,
                      centroids: DataFrame) -> DataFrame:
    """Per seller: delivered lines located at both ends, their distance in km and mean freight.

    ``sellers`` and ``customers`` hold one row per id. Lines are combined per seller and customer
    prefix first, so a seller with very many lines has at most one row per prefix afterwards.
    """
    def points(end: str) -> DataFrame:
        return centroids.select(F.col("zip_code_prefix").alias(f"{end}_zip"),
                                F.col("latitude").alias(f"{end}_lat"),
                                F.col("longitude").alias(f"{end}_lng"))

    zips = customers.select("customer_id", F.col("customer_zip_code_prefix").alias("to_zip"))
    routes = lines.join(zips, "customer_id").groupBy("seller_id", "to_zip").agg(
        F.count("*").alias("n"), F.sum(money("freight_value")).alias("freight"),
        F.count(money("freight_value")).alias("n_freight"))
    origins = sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("from_zip"))
    km = F.when(F.col("from_zip") == F.col("to_zip"), 0.0).otherwise(
        great_circle_km("from_lat", "from_lng", "to_lat", "to_lng"))
    return (routes.join(origins, "seller_id").join(points("from"), "from_zip")
            .join(points("to"), "to_zip").withColumn("km", km)
            .groupBy("seller_id")
            .agg(F.sum("n").alias("lines"),
                 (F.sum(F.col("km") * F.col("n")) / F.sum("n")).alias("mean_km"),
                 F.max("km").alias("max_km"),
                 F.try_divide(F.sum("freight").cast("double"), F.sum("n_freight"))
                 .alias("mean_freight")))
