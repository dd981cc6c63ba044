"""Why delivered orders are missing from the enriched result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.time import calendar_date, local_to_utc
from orderlens.operators.orders import MONEY, item_total_exact, join_items_orders
from orderlens.plans import enrich as plan

REASONS = ("no_customer", "no_location", "clock_change", "no_quote", "no_weather")


def enrichment_losses(tables: plan.CleanTables, dims: plan.Dimensions) -> DataFrame:
    """One row per delivered order and seller that the enrichment drops, with the first reason.

    The lookups are those of the enrichment, but as left joins: a customer listed under several
    zip prefixes gives several rows, and the pair is kept when one of them finds everything.
    ``lost_value`` is the exact sum of the pair's complete line values.
    """
    pairs = (join_items_orders(tables.items, tables.orders)
             .groupBy("order_id", "seller_id", "customer_id", "order_purchase_timestamp",
                      "order_delivered_customer_date")
             .agg(F.coalesce(F.sum(item_total_exact()), F.lit(0).cast(MONEY)).alias("value")))
    purchase = local_to_utc("order_purchase_timestamp")
    delivery = local_to_utc("order_delivered_customer_date")
    pairs = pairs.select("order_id", "seller_id", "customer_id", "value",
                         calendar_date(purchase).alias("purchase_date"),
                         calendar_date(delivery).alias("delivery_date"))
    customers = tables.customers.select("customer_id", "customer_zip_code_prefix").distinct()
    centroids = dims.zip_dimension.select(
        F.col("zip_code_prefix").alias("customer_zip_code_prefix"),
        F.col("latitude").alias("delivery_location_latitude"),
        F.col("longitude").alias("delivery_location_longitude"))
    found = (pairs.join(customers, "customer_id", "left")
             .join(centroids, "customer_zip_code_prefix", "left"))
    found = plan.attach_weather(plan.attach_close(found, dims.market_calendar), dims.weather_daily)

    steps = dict(zip(REASONS, (
        F.col("customer_zip_code_prefix").isNotNull(),
        F.col("delivery_location_latitude").isNotNull(),
        F.col("purchase_date").isNotNull() & F.col("delivery_date").isNotNull(),
        F.col("market_sentiment_on_purchase_date").isNotNull(),
        F.col("delivery_date_mean_temp").isNotNull()
        & F.col("delivery_date_precipitation_sum").isNotNull(),
    )))
    met = found.groupBy("order_id", "seller_id").agg(
        F.first("value").cast("double").alias("lost_value"),
        *[F.bool_or(ok).alias(reason) for reason, ok in steps.items()])
    reason = F.coalesce(*[F.when(~F.col(r), F.lit(r)) for r in REASONS])
    return (met.withColumn("reason", reason).where("reason IS NOT NULL")
            .select("order_id", "seller_id", "reason", "lost_value"))
