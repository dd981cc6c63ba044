"""Order-level joins and aggregates: line values, order-seller totals, zip centroids, location.

Money is summed as decimal so totals are exact and independent of summation order; coordinates
are averaged through a decimal sum for the same reason, which keeps a recomputed centroid in the
same weather cell on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.geo import valid_coordinates
from orderlens.schemas import LOCATED_COLUMNS

# Money: two decimals, wide enough that no price or freight a double can hold in practice
# overflows under ANSI casts.
MONEY = "decimal(20,2)"
# Wide enough for any degree value written with up to 20 decimals.
DEGREES = "decimal(38,20)"

ORDER_SELLER_KEYS = ("order_id", "seller_id", "customer_id", "order_purchase_timestamp",
                     "order_delivered_customer_date")


def money(col: str) -> Column:
    """A money column as an exact two-decimal number; NaN counts as missing."""
    return F.nanvl(F.col(col), F.lit(None).cast("double")).cast(MONEY)


def item_total_exact(price: str = "price", freight: str = "freight_value") -> Column:
    """price + freight as an exact decimal; null when either is null (or NaN)."""
    return money(price) + money(freight)


def item_totals(items: DataFrame) -> DataFrame:
    """Value of each clean line, exact to the cent, as a double."""
    return items.select("order_id", "order_item_id",
                        item_total_exact().cast("double").alias("item_total"))


def join_items_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join of clean lines to clean orders: each line gets its order's customer and times."""
    order_side = orders.select("order_id", "customer_id", "order_purchase_timestamp",
                               "order_delivered_customer_date")
    return items.join(order_side, "order_id", "inner").select(
        "order_id", "order_item_id", "seller_id", "price", "freight_value", "customer_id",
        "order_purchase_timestamp", "order_delivered_customer_date")


def order_seller_totals(joined: DataFrame) -> DataFrame:
    """One row per order and seller: the exact sum of complete line values, 0 when none is.

    A line without freight has no value and adds nothing, not even its price. Rows without a
    customer are dropped before grouping. The grouping keys start with ``order_id``, so a frame
    already hash-partitioned by order (as the join leaves it) is aggregated without a new shuffle.
    """
    return (
        joined.where(F.col("customer_id").isNotNull())
        .groupBy(*ORDER_SELLER_KEYS)
        .agg(F.coalesce(F.sum(item_total_exact()), F.lit(0).cast(MONEY))
             .cast("double").alias("total_order_value"))
        .select("order_id", "seller_id", "customer_id", "order_purchase_timestamp",
                "order_delivered_customer_date", "total_order_value")
    )


def exact_mean(col: str) -> Column:
    """Aggregate: the mean of coordinates, whatever the order in which they are added."""
    return F.sum(F.col(col).cast(DEGREES)).cast("double") / F.count(F.lit(1))


def zip_centroids(points: DataFrame, prefix: str = "geolocation_zip_code_prefix",
                  lat: str = "geolocation_lat", lng: str = "geolocation_lng",
                  with_labels: bool = False) -> DataFrame:
    """Mean point of the clean geocoder points of each zip prefix, repeats counted each time.

    With ``with_labels`` the same aggregate also picks the city of the earliest point (ties to
    the smallest city) and the state of the earliest point that has one, each chosen on its own.
    The prefix domain is bounded, and the aggregate combines map-side, so a hot prefix never
    concentrates raw points in one task.
    """
    aggs = [
        exact_mean(lat).alias("latitude"),
        exact_mean(lng).alias("longitude"),
        F.count(F.lit(1)).alias("n_points"),
    ]
    if with_labels:
        aggs += [
            F.min(F.struct("exported_at", "geolocation_city"))["geolocation_city"].alias("city"),
            F.min(F.when(F.col("geolocation_state").isNotNull(),
                         F.struct("exported_at", "geolocation_state")))["geolocation_state"]
            .alias("state"),
        ]
    out = points.groupBy(F.col(prefix).alias("zip_code_prefix")).agg(*aggs)
    return out.where(valid_coordinates("latitude", "longitude"))


def zip_first_labels(points: DataFrame) -> DataFrame:
    """First city and first non-null state label per prefix of clean geocoder points."""
    return (
        points.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"))
        .agg(
            F.min(F.struct("exported_at", "geolocation_city"))["geolocation_city"].alias("city"),
            F.min(F.when(F.col("geolocation_state").isNotNull(),
                         F.struct("exported_at", "geolocation_state")))["geolocation_state"]
            .alias("state"),
        )
    )


def attach_customer_zip(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join to clean customers: every customer row with the same id gives one row."""
    zips = customers.select("customer_id", "customer_zip_code_prefix")
    return totals.join(zips, "customer_id", "left")


def attach_zip_centroid(df: DataFrame, centroids: DataFrame) -> DataFrame:
    """Left join to zip centroids on the exact prefix text; unknown or null prefixes give null."""
    cents = centroids.select("zip_code_prefix", "latitude", "longitude")
    return df.join(cents, df["customer_zip_code_prefix"] == cents["zip_code_prefix"], "left") \
        .drop(cents["zip_code_prefix"])


def located_totals(items: DataFrame, orders: DataFrame, customers: DataFrame,
                   centroids: DataFrame) -> DataFrame:
    """Located order-seller totals: seven non-null columns, times still local wall times.

    The order-seller aggregate groups by keys that start with ``order_id``, so it runs on the
    partitioning of the line-to-order join without another shuffle.
    """
    totals = order_seller_totals(join_items_orders(items, orders))
    # Rows without a customer zip or a centroid are dropped at the end, so inner joins give the
    # same rows and leave the planner free to broadcast whichever side is small.
    zips = customers.select("customer_id", "customer_zip_code_prefix")
    cents = centroids.select(F.col("zip_code_prefix").alias("customer_zip_code_prefix"),
                             "latitude", "longitude")
    located = totals.join(zips, "customer_id", "inner").join(
        cents, "customer_zip_code_prefix", "inner")
    located = located.select(
        "order_id", "seller_id", "order_purchase_timestamp", "order_delivered_customer_date",
        "total_order_value", F.col("latitude").alias("delivery_location_latitude"),
        F.col("longitude").alias("delivery_location_longitude"))
    return located.na.drop(how="any", subset=list(LOCATED_COLUMNS))
