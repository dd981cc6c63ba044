"""The enrichment as a job that publishes tables.

It reads the raw tables with their declared schemas, writes the three lookup dimensions and reads
them back (cutting the lineage, so a lost executor never recomputes the cleaning, and letting the
planner size the joins from real files), writes the result folder and a row audit of cleaning,
and returns the result read back. Every write replaces its folder, so a rerun into the same
folder leaves the same rows.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import clean
from orderlens.plans import enrich as plan
from orderlens.sources.tables import RawTables
from orderlens.storage import checked_broadcast, write_and_read

log = logging.getLogger(__name__)

# Largest lookup dimension that is broadcast to every task; larger ones are joined by shuffle.
MAX_BROADCAST_ROWS = 500_000


@dataclass(frozen=True)
class EnrichmentRun:
    """What a run published: the result, the cleaning row audit and the dimensions."""

    result: DataFrame
    row_audit: DataFrame | None
    dimensions: plan.Dimensions


def _row_counts(frames: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several frames in one job (one aggregate per frame, unioned)."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("name"), "rows")
             for name, df in frames.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return {r["name"]: r["rows"] for r in union.collect()}


def run_enrichment(spark: SparkSession, raw: RawTables, folder: str,
                   options: plan.EnrichOptions = plan.EnrichOptions(),
                   keep=None, publish: bool = True,
                   fetched_weather: DataFrame | None = None) -> EnrichmentRun:
    """Run the enrichment into ``folder``: dimensions, result and row audit, all as parquet.

    ``keep`` optionally filters the UTC facts before the lookups (a backfill's day range); the
    inputs are always cleaned whole, so the kept rows equal those of a full run. With
    ``publish=False`` the result is returned as a lazy plan for the caller to load, and no row
    audit is recorded. ``fetched_weather`` has cell-days that are used where the responses have none.
    """
    tables = plan.clean_tables(raw)
    weather_table = plan.weather.weather_daily_table(raw.weather_responses)
    if fetched_weather is not None:
        weather_table = plan.weather.fill_from_fetched(weather_table, fetched_weather)

    # The three dimensions and the row counts are independent jobs; submit them together so
    # their small stages overlap, and let the counts run on while the result is written.
    pool = ThreadPoolExecutor(max_workers=4)
    try:
        row_counts = pool.submit(_row_counts, {
            "shop_sellers": raw.shop_sellers, "order_lines": raw.order_lines,
            "shop_orders": raw.shop_orders, "zip_points": raw.zip_points,
            "shop_customers": raw.shop_customers,
            "clean_sellers": clean.clean_sellers(raw.shop_sellers), "clean_order_items": tables.items,
            "clean_orders": tables.orders, "clean_geolocations": tables.geolocations,
            "clean_customers": tables.customers}) if publish else None
        zip_dim = pool.submit(write_and_read, plan.zip_dimension(tables.geolocations),
                              f"{folder}/zip_dimension")
        calendar = pool.submit(write_and_read, plan.market_calendar(raw, options),
                               f"{folder}/market_calendar")
        weather_daily = pool.submit(write_and_read, weather_table, f"{folder}/weather_daily")
        dims = plan.Dimensions(zip_dimension=zip_dim.result(), market_calendar=calendar.result(),
                               weather_daily=weather_daily.result())
        lookups = plan.Dimensions(
            zip_dimension=checked_broadcast(dims.zip_dimension, MAX_BROADCAST_ROWS),
            market_calendar=checked_broadcast(dims.market_calendar, MAX_BROADCAST_ROWS),
            weather_daily=dims.weather_daily,
        )
        facts = plan.utc_facts(plan.located_totals(tables, lookups.zip_dimension), options)
        if keep is not None:
            facts = facts.where(keep)
        if options.fill == "encounter":
            # The encounter walk reads the facts twice; store them once.
            facts = write_and_read(facts, f"{folder}/utc_facts")
        result = plan.enrich(facts, lookups, raw, options)
        if not publish:
            return EnrichmentRun(result=result, row_audit=None, dimensions=dims)
        result = write_and_read(result, f"{folder}/result")
        counted = row_counts.result()
    finally:
        pool.shutdown(wait=True)

    counts = [
        ("shop_sellers", counted["shop_sellers"], counted["clean_sellers"]),
        ("order_lines", counted["order_lines"], counted["clean_order_items"]),
        ("shop_orders", counted["shop_orders"], counted["clean_orders"]),
        ("zip_points", counted["zip_points"], counted["clean_geolocations"]),
        ("shop_customers", counted["shop_customers"], counted["clean_customers"]),
    ]
    for name, n_in, n_out in counts:
        log.info("cleaned %s: %d rows in, %d rows out", name, n_in, n_out)
    audit = spark.createDataFrame(
        [(n, i, o, i - o) for n, i, o in counts],
        "table_name string, rows_in bigint, rows_out bigint, dropped bigint")
    audit = write_and_read(audit, f"{folder}/row_audit")
    return EnrichmentRun(result=result, row_audit=audit, dimensions=dims)
