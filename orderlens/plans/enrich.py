"""The order enrichment plan: raw exports to one enriched row per located order-seller total.

The plan is one lazy DataFrame. Its shape, with the exchanges it needs:

* lines and orders are deduplicated (repeats cut map-side), joined on ``order_id`` and summed per
  order and seller on the join's partitioning, without another shuffle;
* the totals meet clean customers on ``customer_id`` (a shuffled join; both sides grow);
* the zip dimension, the market calendar and the weather table are aggregates over bounded
  domains (zip prefixes, calendar days, grid cells times days) and are joined on their keys, where
  adaptive execution turns them into broadcasts once their real size is known. A hot zip prefix
  therefore never lands in a single shuffle partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.time import calendar_date, local_to_utc
from orderlens.operators import clean, market, orders, weather
from orderlens.schemas import ENRICHED_COLUMNS
from orderlens.settings import LOCAL_TIMEZONE, MARKET_LOOKBACK_DAYS, MARKET_TICKER
from orderlens.sources.tables import RawTables


@dataclass(frozen=True)
class EnrichOptions:
    """Parameters of the enrichment.

    fill: 'asof' takes the last quote on or before the day within ``lookback_days``; 'encounter'
        carries the last close over days in order of first appearance (the batch's encounter order).
    date_basis: 'utc' looks quotes and weather up by UTC calendar day, 'local' by the local day.
    """

    fill: str = "asof"
    date_basis: str = "utc"
    ticker: str = MARKET_TICKER
    lookback_days: int = MARKET_LOOKBACK_DAYS
    timezone: str = LOCAL_TIMEZONE


@dataclass(frozen=True)
class CleanTables:
    """The cleaned order tables the enrichment starts from."""

    orders: DataFrame
    items: DataFrame
    customers: DataFrame
    geolocations: DataFrame


@dataclass(frozen=True)
class Dimensions:
    """Lookup tables over bounded domains: zip prefixes, calendar days, grid cell-days."""

    zip_dimension: DataFrame
    market_calendar: DataFrame
    weather_daily: DataFrame


def clean_tables(raw: RawTables) -> CleanTables:
    """Clean order tables.

    Each deduplication window keeps one row per key with ``row_number() == 1``, which lets Spark
    cut repeated exports map-side before the shuffle, so a key or a group of copies holding a
    large share of the rows never reaches one task whole. The join of lines to orders then
    shuffles the deduplicated lines by order, where adaptive execution can still split a hot
    order, and the order-seller aggregate reuses that partitioning.
    """
    return CleanTables(
        orders=clean.clean_orders(raw.shop_orders),
        items=clean.clean_order_items(raw.order_lines),
        customers=clean.clean_customers(raw.shop_customers),
        geolocations=clean.clean_geolocations(raw.zip_points),
    )


def zip_dimension(geolocations: DataFrame) -> DataFrame:
    """One row per clean zip prefix: centroid, first city and state labels, point count."""
    return orders.zip_centroids(geolocations, with_labels=True).select(
        "zip_code_prefix", "latitude", "longitude", "city", "state", "n_points")


def market_calendar(raw: RawTables, options: EnrichOptions = EnrichOptions()) -> DataFrame:
    """As-of close of every day of the quote span, extended by the lookback past the last quote."""
    quotes = market.ticker_quotes(raw.index_quotes, options.ticker)
    return market.daily_calendar(quotes, options.lookback_days, extend_days=options.lookback_days)


def dimensions(raw: RawTables, tables: CleanTables,
               options: EnrichOptions = EnrichOptions()) -> Dimensions:
    """The three lookup dimensions as lazy plans."""
    return Dimensions(
        zip_dimension=zip_dimension(tables.geolocations),
        market_calendar=market_calendar(raw, options),
        weather_daily=weather.weather_daily_table(raw.weather_responses),
    )


def located_totals(tables: CleanTables, zip_dim: DataFrame) -> DataFrame:
    """Located order-seller totals with local wall times (seven non-null columns)."""
    return orders.located_totals(tables.items, tables.orders, tables.customers, zip_dim)


def utc_facts(located: DataFrame, options: EnrichOptions = EnrichOptions()) -> DataFrame:
    """Convert both local times to UTC, drop rows in a daylight-saving gap or overlap, and add the
    lookup days: ``purchase_date`` and ``delivery_date`` on the chosen basis, plus the local days."""
    df = located.withColumns({
        "purchase_local_date": calendar_date("order_purchase_timestamp"),
        "delivery_local_date": calendar_date("order_delivered_customer_date"),
        "order_purchase_timestamp": local_to_utc("order_purchase_timestamp", options.timezone),
        "order_delivered_customer_date": local_to_utc("order_delivered_customer_date",
                                                      options.timezone),
    }).na.drop(how="any", subset=["order_purchase_timestamp", "order_delivered_customer_date"])
    if options.date_basis == "local":
        return df.withColumns({
            "purchase_date": F.col("purchase_local_date"),
            "delivery_date": F.col("delivery_local_date"),
        })
    if options.date_basis != "utc":
        raise ValueError(f"date_basis must be 'utc' or 'local', not {options.date_basis!r}")
    return df.withColumns({
        "purchase_date": calendar_date("order_purchase_timestamp"),
        "delivery_date": calendar_date("order_delivered_customer_date"),
    })


def attach_close(facts: DataFrame, calendar: DataFrame, how: str = "left") -> DataFrame:
    """Attach the calendar close of each fact's purchase day (join on the day)."""
    closes = calendar.select(F.col("calendar_date").alias("purchase_date"),
                             F.col("close").alias("market_sentiment_on_purchase_date"))
    if how == "inner":
        closes = closes.where(F.col("market_sentiment_on_purchase_date").isNotNull())
    return facts.join(closes, "purchase_date", how)


def attach_weather(facts: DataFrame, weather_daily: DataFrame, how: str = "left") -> DataFrame:
    """Attach the weather of the delivery cell on the delivery day (join on cell and day)."""
    cells = weather.with_delivery_cell(facts)
    table = weather_daily.select(
        F.col("latitude").alias("cell_latitude"), F.col("longitude").alias("cell_longitude"),
        F.col("obs_date").alias("delivery_date"),
        F.col("mean_temp").alias("delivery_date_mean_temp"),
        F.col("precipitation").alias("delivery_date_precipitation_sum"))
    if how == "inner":
        table = table.na.drop(subset=["delivery_date_mean_temp",
                                      "delivery_date_precipitation_sum"])
    return cells.join(table, ["cell_latitude", "cell_longitude", "delivery_date"], how)


def finish(df: DataFrame) -> DataFrame:
    """The ten output columns, rows with any null dropped."""
    return df.select(*ENRICHED_COLUMNS).na.drop(how="any", subset=list(ENRICHED_COLUMNS))


def encounter_closes(facts: DataFrame, raw: RawTables, options: EnrichOptions) -> DataFrame:
    """Close per purchase day by the encounter-order walk over the batch's distinct days."""
    first_seen = market.distinct_purchase_dates(facts)
    lo = first_seen.select(F.min("purchase_date")).scalar()
    hi = first_seen.select(F.max("purchase_date")).scalar()
    quotes = market.ticker_quotes(
        raw.index_quotes.where(F.col("quote_date").between(lo, hi)), options.ticker)
    filled = market.encounter_fill(first_seen, quotes)
    return filled.select(F.col("purchase_date").alias("calendar_date"), "close")


def enrich(facts: DataFrame, dims: Dimensions, raw: RawTables,
           options: EnrichOptions = EnrichOptions()) -> DataFrame:
    """Attach close and weather to UTC facts and keep complete rows, in output column order."""
    if options.fill == "asof":
        calendar = dims.market_calendar
    elif options.fill == "encounter":
        calendar = encounter_closes(facts, raw, options)
    else:
        raise ValueError(f"fill must be 'asof' or 'encounter', not {options.fill!r}")
    # Rows without a close or weather are dropped at the end, so inner joins give the same rows
    # and let adaptive execution broadcast the smaller side, whichever it is.
    closed = attach_close(facts, calendar, "inner")
    return finish(attach_weather(closed, dims.weather_daily, "inner"))


def seller_order_context(raw: RawTables, options: EnrichOptions = EnrichOptions(),
                         dims: Dimensions | None = None) -> DataFrame:
    """The whole enrichment as one lazy plan over the raw tables."""
    tables = clean_tables(raw)
    dims = dims or dimensions(raw, tables, options)
    facts = utc_facts(located_totals(tables, dims.zip_dimension), options)
    return enrich(facts, dims, raw, options)
