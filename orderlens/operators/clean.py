"""Cleaning recipes of the raw export tables.

Every recipe filters first and deduplicates second, so the surviving row of a key is its first
*valid* export. "First" is defined by data, never by file order: the earliest ``exported_at`` with
explicit tie-breaking columns, which makes the choice independent of partitioning and reruns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.geo import valid_coordinates
from orderlens.functions.text import normalize_place
from orderlens.functions.time import parse_local_time, unparsable_time
from orderlens.settings import MISSING_TEXT

ORDER_ITEM_REQUIRED = ("order_id", "order_item_id", "product_id", "seller_id", "price")
ORDER_REQUIRED = ("order_id", "order_purchase_timestamp", "order_delivered_customer_date")
ORDER_TIME_COLUMNS = ("order_purchase_timestamp", "order_delivered_customer_date")


def drop_missing_required(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any listed column is null; a NaN in a numeric column counts as missing."""
    return df.na.drop(how="any", subset=list(columns))


def filter_delivered(df: DataFrame, status_col: str = "order_status",
                     status: str = "delivered") -> DataFrame:
    """Keep rows whose status equals ``status`` exactly; case and spaces count."""
    return df.where(F.col(status_col) == F.lit(status))


def filter_valid_coordinates(df: DataFrame, lat: str = "geolocation_lat",
                             lng: str = "geolocation_lng") -> DataFrame:
    """Keep rows with latitude in [-90, 90] and longitude in [-180, 180]; null or NaN fails."""
    return df.where(valid_coordinates(lat, lng))


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the smallest in ``order`` (ascending, nulls first).

    ``row_number() == 1`` lets Spark insert a per-partition group limit before the shuffle, so
    repeated exports of a key are pruned map-side and a hot key sends at most one row per map
    task to its reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def _asc(*names: str) -> list[Column]:
    return [F.col(n).asc_nulls_first() for n in names]


def parse_order_times(orders: DataFrame) -> DataFrame:
    """Parse the purchase and delivery texts into zone-less timestamps (null when unparsable)."""
    return orders.withColumns({c: parse_local_time(c) for c in ORDER_TIME_COLUMNS})


def clean_sellers(sellers: DataFrame) -> DataFrame:
    """Normalized city ('nan' when missing), required id, first export per seller."""
    df = sellers.withColumn("seller_city", normalize_place("seller_city", MISSING_TEXT))
    df = drop_missing_required(df, ["seller_id"])
    df = keep_first(df, ["seller_id"], _asc("exported_at", "seller_zip_code_prefix",
                                             "seller_city", "seller_state"))
    return df.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state",
                     "exported_at")


def clean_order_items(lines: DataFrame) -> DataFrame:
    """Required fields (freight may be missing), then the first export of each order line."""
    df = drop_missing_required(lines, ORDER_ITEM_REQUIRED)
    df = keep_first(df, ["order_id", "order_item_id"],
                    _asc("exported_at", "price", "freight_value", "product_id", "seller_id",
                         "shipping_limit_date"))
    return df.select("order_id", "order_item_id", "product_id", "seller_id",
                     "shipping_limit_date", "price", "freight_value", "exported_at")


def clean_orders(orders: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Parsed times, required fields, status exactly 'delivered', first valid export per order.

    ``extra`` names raw columns to carry along from the surviving export; among exports that are alike
    in all else, the one with the smallest of them, nulls first.
    """
    df = parse_order_times(orders)
    df = drop_missing_required(df, ORDER_REQUIRED)
    df = filter_delivered(df)
    df = keep_first(df, ["order_id"], _asc("exported_at", "order_delivered_customer_date",
                                           "order_purchase_timestamp", "customer_id", *extra))
    return df.select("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                     "order_delivered_customer_date", "exported_at", *extra)


def clean_geolocations(points: DataFrame) -> DataFrame:
    """Normalized city, required prefix and coordinates in range; repeated points stay."""
    df = points.withColumn("geolocation_city", normalize_place("geolocation_city", MISSING_TEXT))
    df = drop_missing_required(df, ["geolocation_zip_code_prefix", "geolocation_lat",
                                    "geolocation_lng"])
    df = filter_valid_coordinates(df)
    return df.select("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
                     "geolocation_city", "geolocation_state", "exported_at")


def clean_customers(customers: DataFrame) -> DataFrame:
    """Rows with a customer id and a zip prefix; no deduplication, values unchanged."""
    return drop_missing_required(customers, ["customer_id", "customer_zip_code_prefix"])


def first_export_per_customer(customers: DataFrame) -> DataFrame:
    """One row per customer id: its earliest export, ties broken by the other columns."""
    return keep_first(customers, ["customer_id"],
                      _asc("exported_at", "customer_unique_id", "customer_zip_code_prefix",
                           "customer_city", "customer_state"))


# Recipes chosen by column signature; the first matching rule wins.
RECIPES = (
    ("sellers", lambda cols: "seller_zip_code_prefix" in cols, clean_sellers),
    ("order_items", lambda cols: "order_id" in cols and "order_item_id" in cols, clean_order_items),
    ("orders", lambda cols: "order_status" in cols, clean_orders),
    ("geolocations", lambda cols: "geolocation_zip_code_prefix" in cols, clean_geolocations),
)


def recipe_name(columns: Sequence[str]) -> str:
    """Name of the recipe that a table with these columns gets; 'none' when nothing matches."""
    cols = set(columns)
    for name, matches, _ in RECIPES:
        if matches(cols):
            return name
    return "none"


def clean_by_schema(df: DataFrame) -> tuple[str, DataFrame]:
    """Pick a table's recipe from its column names and apply it; unknown tables pass through."""
    cols = set(df.columns)
    for name, matches, recipe in RECIPES:
        if matches(cols):
            return name, recipe(df)
    return "none", df


def rejected_copies(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    reason: Column) -> DataFrame:
    """Every row of ``df`` that a first-valid-row-per-key cleaning drops, with its reason.

    ``reason`` names why a row is invalid (null when it is valid); a valid row that is not its
    key's first is a 'duplicate'. Identical rows are first counted together (a map-side combined
    aggregate), the first valid row of each key is chosen among the distinct rows, and each
    distinct row is then repeated once per rejected copy. Neither a hot key nor a large group of
    copies is ever ranked row by row in one task.
    """
    cols = df.columns
    groups = (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
              .withColumn("_reason", reason))
    invalid = groups.where(F.col("_reason").isNotNull()).withColumn("_rejected", F.col("_copies"))
    valid = groups.where(F.col("_reason").isNull())
    winners = keep_first(valid, keys, order).select(*[F.col(c).alias(f"_w_{c}") for c in cols])
    matched = valid.join(winners, [valid[k] == winners[f"_w_{k}"] for k in keys], "left")
    same = F.lit(True)
    for c in cols:
        same = same & matched[c].eqNullSafe(matched[f"_w_{c}"])
    duplicates = (matched.withColumn("_rejected",
                                     F.col("_copies") - F.when(same, 1).otherwise(0))
                  .withColumn("_reason", F.lit("duplicate")))
    out = invalid.unionByName(duplicates.select(*invalid.columns))
    return (out.where(F.col("_rejected") > 0)
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_rejected").cast("int"))))
            .drop("_copy", "_copies", "_rejected"))


def order_rejects(orders: DataFrame) -> DataFrame:
    """Every raw order row that ``clean_orders`` drops, with the first reason that applies."""
    parsed = orders.withColumns({
        "_purchase": parse_local_time("order_purchase_timestamp"),
        "_delivered": parse_local_time("order_delivered_customer_date"),
    })
    reason = (
        F.when(F.col("order_id").isNull(), "missing_id")
        .when(F.col("_purchase").isNull(), "bad_purchase_time")
        .when(F.col("_delivered").isNull(), "bad_delivery_time")
        .when(F.col("order_status") != F.lit("delivered"), "not_delivered")
    )
    rejected = rejected_copies(parsed, ["order_id"],
                               _asc("exported_at", "_delivered", "_purchase", "customer_id"),
                               reason)
    return rejected.select(F.lit("shop_orders").alias("table_name"),
                           F.coalesce(F.col("order_id"), F.lit("")).alias("row_key"),
                           F.col("_reason").alias("reason"), "exported_at")


def line_rejects(lines: DataFrame) -> DataFrame:
    """Every raw line row that ``clean_order_items`` drops, with the first reason that applies."""
    missing = F.lit(False)
    for c in ORDER_ITEM_REQUIRED:
        missing = missing | F.col(c).isNull()
    missing = missing | F.isnan("price")
    rejected = rejected_copies(
        lines, ["order_id", "order_item_id"],
        _asc("exported_at", "price", "freight_value", "product_id", "seller_id",
             "shipping_limit_date"),
        F.when(missing, "missing_required"))
    key = F.concat_ws("#", F.coalesce(F.col("order_id"), F.lit("")),
                      F.coalesce(F.col("order_item_id").cast("string"), F.lit("")))
    return rejected.select(F.lit("order_lines").alias("table_name"), key.alias("row_key"),
                           F.col("_reason").alias("reason"), "exported_at")


def unparsable_time_counts(orders: DataFrame) -> DataFrame:
    """One row: how many purchase and delivery texts are present but unparsable."""
    return orders.agg(
        F.count_if(unparsable_time("order_purchase_timestamp")).alias("bad_purchase"),
        F.count_if(unparsable_time("order_delivered_customer_date")).alias("bad_delivery"),
    )
