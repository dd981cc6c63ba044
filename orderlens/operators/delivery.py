"""Order-level reports: delivery promises and who breaks them, where orders go, who buys again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.geo import great_circle_km
from orderlens.functions.text import normalize_place
from orderlens.functions.time import calendar_date, local_to_utc, parse_local_time, wall_micros
from orderlens.operators.orders import DEGREES, MONEY, exact_mean
from orderlens.settings import LOCAL_TIMEZONE, MISSING_TEXT

# South, north, west and east bounds of Brazil in whole degrees.
BRAZIL = (-34.0, 6.0, -74.0, -34.0)


def seller_delivery_promise(orders: DataFrame, items: DataFrame,
                            tz: str = LOCAL_TIMEZONE) -> DataFrame:
    """Per seller and local purchase month: delivered orders, mean delivery time, late share.

    ``orders`` are clean orders carrying ``order_estimated_delivery_date``; ``items`` are clean
    lines, which say which sellers took part in each order. An order counts once per seller.
    Delivery time is measured between the UTC instants of purchase and delivery, so orders whose
    local times fall in a daylight-saving gap or overlap are left out. An order is late when its
    local delivery day is after the promised day; an order without a readable promise is never
    late. The per-seller aggregate combines map-side, so a hot seller adds no skew.
    """
    timed = orders.select(
        "order_id",
        calendar_date("order_purchase_timestamp").alias("purchase_local_date"),
        calendar_date("order_delivered_customer_date").alias("delivered_local_date"),
        local_to_utc("order_purchase_timestamp", tz).alias("purchase_utc"),
        local_to_utc("order_delivered_customer_date", tz).alias("delivered_utc"),
        calendar_date(parse_local_time("order_estimated_delivery_date")).alias("promised"),
    ).na.drop(subset=["purchase_utc", "delivered_utc"])
    pairs = items.select("order_id", "seller_id").distinct()
    joined = pairs.join(timed, "order_id", "inner")
    seconds = F.timestamp_diff("SECOND", F.col("purchase_utc"), F.col("delivered_utc"))
    late = F.coalesce(F.col("delivered_local_date") > F.col("promised"), F.lit(False))
    return (
        joined.groupBy("seller_id", F.trunc("purchase_local_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            (F.sum(seconds) / F.count(F.lit(1)) / F.lit(86_400.0)).alias("mean_delivery_days"),
            F.count_if(late).alias("late_orders"),
        )
        .withColumn("late_share", F.col("late_orders") / F.col("orders"))
    )


def repeat_buyers(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Per person (``customer_unique_id``): delivered orders, sellers bought from, exact value
    spent, first and last purchase (local times), and whether they bought more than once.

    ``totals`` are order-seller totals; ``customers`` are clean customer rows, each per-order
    customer id mapped to its person once however often it was exported. Distinct counts are
    computed by Spark's expansion into (person, order) and (person, seller) groups, which combine
    map-side, so a person with very many orders adds no skew.
    """
    people = customers.select("customer_id", "customer_unique_id").distinct()
    bought = totals.join(people, "customer_id", "inner")
    return (
        bought.groupBy("customer_unique_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct("seller_id").alias("sellers"),
            F.sum(F.col("total_order_value").cast(MONEY)).cast("double")
            .alias("total_value"),
            F.min("order_purchase_timestamp").alias("first_purchase"),
            F.max("order_purchase_timestamp").alias("last_purchase"),
        )
        .withColumn("repeat_buyer", F.col("orders") > 1)
    )


def late_causes(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: late deliveries by who caused them, the seller or the carrier.

    ``items`` are clean order lines; ``orders`` are clean orders with the raw promise and hand-over texts.
    Each order counts once per seller. It is late when its local delivery day is after the promised one.
    The seller caused it if the hand-over was after the earliest shipping limit of its lines, else the
    carrier; without a readable hand-over or limit nobody is named.
    """
    limits = items.groupBy("order_id", "seller_id").agg(
        F.min(parse_local_time("shipping_limit_date")).alias("limit"))
    delivered = calendar_date("order_delivered_customer_date")
    promised = calendar_date(parse_local_time("order_estimated_delivery_date"))
    timed = orders.select("order_id", F.coalesce(delivered > promised, F.lit(False)).alias("is_late"),
                          parse_local_time("order_delivered_carrier_date").alias("handed_over"))
    late, too_late = F.col("is_late"), F.col("handed_over") > F.col("limit")
    return limits.join(timed, "order_id").groupBy("seller_id").agg(
        F.count("*").alias("orders"), F.count_if(too_late).alias("handed_over_late"),
        F.count_if(late).alias("late"), F.count_if(late & too_late).alias("late_by_seller"),
        F.count_if(late & ~too_late).alias("late_by_carrier"),
        F.count_if(late & too_late.isNull()).alias("late_unknown"))


def delivery_points(orders: DataFrame, customers: DataFrame, zip_dimension: DataFrame,
                    tz: str = LOCAL_TIMEZONE) -> DataFrame:
    """One delivery point per clean order: the customer's address at delivery, located.

    The address is the customer's row exported last before the delivery, else the first after it;
    ``customers`` are raw exports. It is located by its zip prefix as written, by the prefix filled with
    zeros, or by the mean centroid of the prefixes of its city and state (``method``: prefix,
    leading_zero, city or none). Orders whose delivery time is skipped or repeated by a clock change,
    and those of unknown customers, are left out.
    """
    delivered = orders.select("order_id", "customer_id", wall_micros(
        local_to_utc("order_delivered_customer_date", tz)).alias("delivered")).where("delivered is not null")
    exported = F.unix_micros("exported_at")
    later = exported > F.col("delivered")
    address = F.struct(later.alias("later"), F.when(later, exported).otherwise(-exported).alias("distance"),
                       "customer_zip_code_prefix", "customer_city", "customer_state")
    chosen = delivered.join(customers, "customer_id").groupBy("order_id", "customer_id").agg(F.min(address).alias("a"))
    prefix = F.col("a.customer_zip_code_prefix")
    chosen = chosen.select(
        "order_id", "customer_id", prefix.alias("prefix"),
        F.when(F.length(prefix) < 5, F.lpad(prefix, 5, "0")).alias("filled"),
        normalize_place("a.customer_city", MISSING_TEXT).alias("city"), F.upper("a.customer_state").alias("state"))

    def centroids(key: str, name: str) -> DataFrame:
        return zip_dimension.select(F.col("zip_code_prefix").alias(key), F.struct("latitude", "longitude").alias(name))

    cities = (zip_dimension.where(F.col("city") != MISSING_TEXT).groupBy("city", F.upper("state").alias("state"))
              .agg(F.struct(exact_mean("latitude").alias("latitude"), exact_mean("longitude").alias("longitude"))
                   .alias("by_city")))
    found = (chosen.join(centroids("prefix", "by_prefix"), "prefix", "left")
             .join(centroids("filled", "by_filled"), "filled", "left").join(cities, ["city", "state"], "left"))
    method = (F.when(F.col("by_prefix").isNotNull(), "prefix").when(F.col("by_filled").isNotNull(), "leading_zero")
              .when(F.col("by_city").isNotNull(), "city").otherwise("none"))
    point = F.coalesce("by_prefix", "by_filled", "by_city")
    return found.select("order_id", "customer_id", method.alias("method"), point["latitude"].alias("latitude"),
                        point["longitude"].alias("longitude"))


def centre_shifts(points: DataFrame, customers: DataFrame, orders: DataFrame,
                  area: tuple[float, float, float, float] = BRAZIL) -> DataFrame:
    """Zip prefixes with geocoder points outside ``area``, and how far those pull the centre away.

    ``points``, ``customers`` and ``orders`` are clean. Returns per prefix its points, those outside, the
    mean of those inside (null without any), the distance from the mean of all to it, and the delivered
    orders of customers with that prefix.
    """
    south, north, west, east = area
    inside = F.col("latitude").between(south, north) & F.col("longitude").between(west, east)
    placed = points.select(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
                           F.col("geolocation_lat").alias("latitude"), F.col("geolocation_lng").alias("longitude"))
    placed = placed.withColumns({"inside_latitude": F.when(inside, F.col("latitude")),
                                 "inside_longitude": F.when(inside, F.col("longitude"))})

    def inside_mean(name: str) -> Column:
        return F.sum(F.col(name).cast(DEGREES)).cast("double") / F.nullif(F.count(name), F.lit(0))

    centres = placed.groupBy("zip_code_prefix").agg(
        F.count("*").alias("points"), F.count_if(~inside).alias("outside_points"),
        exact_mean("latitude").alias("all_latitude"), exact_mean("longitude").alias("all_longitude"),
        inside_mean("inside_latitude").alias("latitude"), inside_mean("inside_longitude").alias("longitude"),
    ).where("outside_points > 0")
    homes = customers.select("customer_id", F.col("customer_zip_code_prefix").alias("zip_code_prefix")).distinct()
    affected = homes.join(centres.select("zip_code_prefix"), "zip_code_prefix", "left_semi")
    counts = affected.join(orders.select("customer_id"), "customer_id").groupBy("zip_code_prefix").agg(
        F.count("*").alias("orders"))
    shift = F.when(F.col("latitude").isNotNull(),
                   great_circle_km("all_latitude", "all_longitude", "latitude", "longitude"))
    return centres.join(counts, "zip_code_prefix", "left").select(
        "zip_code_prefix", "points", "outside_points", "latitude", "longitude", shift.alias("shift_km"),
        F.coalesce("orders", F.lit(0)).alias("orders"))
