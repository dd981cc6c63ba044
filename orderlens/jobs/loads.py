"""Load jobs: partitioned publishing, daily runs, backfills, upserts, retention, serving, JDBC."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, StringType, StructField, StructType

from orderlens.jobs.quality import ENRICHED_RANGES
from orderlens.operators import clean, quality
from orderlens.plans import enrich as plan
from orderlens.plans import loads, maintenance
from orderlens.plans.catalog_table import CatalogTable, replace_rows, upsert
from orderlens.plans.run import MAX_BROADCAST_ROWS, run_enrichment
from orderlens.sources.tables import read_all
from orderlens.storage import checked_broadcast, new_run_folder, write_and_read

RUN_DATE = dt.date(2017, 11, 24)
BACKFILL_START, BACKFILL_END = dt.date(2017, 1, 1), dt.date(2017, 12, 31)
LOOP_START, LOOP_END = dt.date(2017, 2, 1), dt.date(2017, 3, 31)
UPSERT_CUT = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)
RERUN_START, RERUN_END = dt.date(2017, 11, 20), dt.date(2017, 12, 10)
SEPARATE_LOADS = 12
OUTAGE_START, OUTAGE_END = dt.date(2018, 10, 8), dt.date(2018, 10, 21)
RETENTION_AS_OF, RETENTION_YEARS = dt.date(2018, 10, 17), 1
SERVING_PERIOD = (dt.datetime(2018, 1, 1), dt.datetime(2018, 4, 1))
SERVING_BOX = (-25.0, -15.0, -55.0, -40.0)


def enriched_days(spark: SparkSession, folder: str, run_folder: str, start: dt.date | None = None,
                  end: dt.date | None = None) -> DataFrame:
    """Enriched rows with their UTC purchase day, optionally only days ``start..end``.

    Inputs are cleaned whole before the day filter, so the rows of a day equal those of a full run.
    """
    keep = None
    if start is not None:
        keep = F.col("purchase_date").between(F.lit(start), F.lit(end))
    run = run_enrichment(spark, read_all(spark, folder), run_folder, keep=keep, publish=False)
    return loads.with_purchase_day(run.result)


def partition_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Load the enriched rows into a table partitioned by UTC purchase day; return it read back."""
    run_folder = new_run_folder(spark, "partition_overwrite")
    table = loads.DayPartitionedTable(spark, f"{run_folder}/served")
    table.replace_partitions(enriched_days(spark, folder, run_folder))
    return table.read()


def _staged_days(spark: SparkSession, folder: str, run_folder: str, start: dt.date,
                 end: dt.date) -> DataFrame:
    """Enriched rows of days ``start..end``, computed once and staged partitioned by day, so that
    finding the days that get rows and publishing them read the stage, not the whole plan."""
    return write_and_read(enriched_days(spark, folder, run_folder, start, end),
                          f"{run_folder}/staged", partition_by=(loads.PARTITION_COLUMN,))


def run_day(spark: SparkSession, folder: str, table_path: str, day: dt.date,
            run_folder: str) -> DataFrame:
    """One daily run: enrich ``day`` from whole inputs and replace exactly that partition."""
    table = loads.DayPartitionedTable(spark, table_path)
    table.replace_range(_staged_days(spark, folder, run_folder, day, day), day, day)
    return table.read().where(F.col(loads.PARTITION_COLUMN) == F.lit(day))


def daily_incremental_run(spark: SparkSession, folder: str) -> DataFrame:
    """The daily run for the configured day, into a fresh partitioned table."""
    run_folder = new_run_folder(spark, "daily_incremental_run")
    return run_day(spark, folder, f"{run_folder}/served", RUN_DATE, run_folder)


def backfill(spark: SparkSession, folder: str, table_path: str, start: dt.date, end: dt.date,
             run_folder: str) -> DataFrame:
    """Rerun the enrichment for days ``start..end`` and make the table hold exactly those rows
    for that range; return the range read back."""
    table = loads.DayPartitionedTable(spark, table_path)
    table.replace_range(_staged_days(spark, folder, run_folder, start, end), start, end)
    return table.read().where(F.col(loads.PARTITION_COLUMN).between(F.lit(start), F.lit(end)))


def backfill_range(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill of the configured range into a table first loaded with a full run."""
    run_folder = new_run_folder(spark, "backfill_range")
    path = f"{run_folder}/served"
    loads.DayPartitionedTable(spark, path).replace_partitions(
        enriched_days(spark, folder, f"{run_folder}/full"))
    return backfill(spark, folder, path, BACKFILL_START, BACKFILL_END, f"{run_folder}/range")


def replay_daily_runs(spark: SparkSession, folder: str, table_path: str, start: dt.date,
                      end: dt.date, run_folder: str, resume_from: dt.date | None = None) -> DataFrame:
    """Replay daily runs over ``start..end`` in date order, one partition replacement per day.

    The inputs do not change during a replay, so the enrichment of the range is computed once from
    whole inputs and staged partitioned by day; each day's run then replaces its own partition
    from the staged day. Every step is an idempotent partition replacement, so repeating a day or
    restarting from ``resume_from`` leaves the same table.
    """
    day = resume_from or start
    staged = _staged_days(spark, folder, run_folder, day, end)
    table = loads.DayPartitionedTable(spark, table_path)
    while day <= end:
        rows = staged.where(F.col(loads.PARTITION_COLUMN) == F.lit(day))
        table.replace_range(rows, day, day)
        day += dt.timedelta(days=1)
    return table.read()


def backfill_daily_loop(spark: SparkSession, folder: str) -> DataFrame:
    """Daily runs replayed over the configured range into a table that starts empty."""
    run_folder = new_run_folder(spark, "backfill_daily_loop")
    return replay_daily_runs(spark, folder, f"{run_folder}/served", LOOP_START, LOOP_END,
                             run_folder)


def _early_raw(spark: SparkSession, folder: str, cut: dt.datetime):
    raw = read_all(spark, folder)
    before = F.col("exported_at") < F.lit(cut)
    return raw.with_(shop_orders=raw.shop_orders.where(before),
                     order_lines=raw.order_lines.where(before),
                     shop_customers=raw.shop_customers.where(before))


def upsert_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Load an early cut of the enrichment, then upsert a full run by (order_id, seller_id).

    The table is partitioned by purchase month.
    """
    run_folder = new_run_folder(spark, "upsert_by_key")
    early = loads.with_purchase_period(run_enrichment(
        spark, _early_raw(spark, folder, UPSERT_CUT), f"{run_folder}/early", publish=False).result, "month")
    table = CatalogTable(spark, f"{run_folder}/served", early.schema, "purchase_month")
    table.publish(early, [], "early")
    updates = run_enrichment(spark, read_all(spark, folder), f"{run_folder}/updates").result
    upsert(table, loads.with_purchase_period(updates, "month"), ["order_id", "seller_id"], "updates")
    return table.read().drop("purchase_month")


def retention_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Split the enriched rows into an archive (older than a year) and the serving table."""
    run_folder = new_run_folder(spark, "retention_archive")
    result = run_enrichment(spark, read_all(spark, folder), run_folder).result
    return loads.apply_retention(result, RETENTION_AS_OF, RETENTION_YEARS,
                                 f"{run_folder}/archive", f"{run_folder}/serving")


def conform_output_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows cast to the serving types, with the first misfit column named."""
    return loads.conform(plan.seller_order_context(read_all(spark, folder)))


def jdbc_bulk_load(spark: SparkSession, folder: str, url: str | None = None,
                   table: str = "seller_order_enriched") -> DataFrame:
    """Conformed rows that fit, batch-loaded into a relational table; the table read back.

    Without ``url`` the target is an in-memory Derby database private to this process.
    """
    conformed = loads.conform(plan.seller_order_context(read_all(spark, folder)))
    fitting = conformed.where(F.col("reject_reason").isNull()).drop("reject_reason")
    url = url or f"jdbc:derby:memory:orderlens_{uuid.uuid4().hex};create=true"
    return loads.jdbc_load(fitting, url, table)


def serving_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Point query on the served table: the busiest seller, a purchase quarter, a delivery box."""
    run_folder = new_run_folder(spark, "serving_lookup")
    result = run_enrichment(spark, read_all(spark, folder), run_folder).result
    served = loads.served_layout(result, f"{run_folder}/served")
    top = (served.groupBy("seller_id").count()
           .orderBy(F.col("count").desc(), F.col("seller_id").asc()).first())
    if top is None:
        return served.limit(0)
    return loads.lookup(served, top["seller_id"], SERVING_PERIOD, SERVING_BOX)


def rerun_days_in_periods(table: CatalogTable, rows: DataFrame, start: dt.date, end: dt.date,
                          load: str) -> None:
    """Replace days ``start..end`` of a table partitioned by month or year; other days stay.

    ``rows`` must lie in that range. Only the periods that the range touches are written anew.
    """
    grain = table.column.removeprefix("purchase_")
    days = [start + dt.timedelta(days=k) for k in range((end - start).days + 1)]
    periods = {day.replace(day=1, month=1 if grain == "year" else day.month) for day in days}
    day = F.col("order_purchase_timestamp").cast("date")
    replace_rows(table, loads.with_purchase_period(rows, grain),
                 day.between(F.lit(start), F.lit(end)), periods, load)


def monthly_partition_load(spark: SparkSession, folder: str, grain: str = "month") -> DataFrame:
    """Rerun some purchase days into a table partitioned by purchase month (or year).

    The table first holds an early cut of the enrichment. The rerun replaces exactly its days, and
    the other days of the same months keep their rows.
    """
    run_folder = new_run_folder(spark, "monthly_partition_load")
    early = loads.with_purchase_period(run_enrichment(
        spark, _early_raw(spark, folder, UPSERT_CUT), f"{run_folder}/early", publish=False).result, grain)
    table = CatalogTable(spark, f"{run_folder}/served", early.schema, f"purchase_{grain}")
    table.publish(early, [], "early")
    rerun = enriched_days(spark, folder, f"{run_folder}/rerun", RERUN_START, RERUN_END)
    rerun_days_in_periods(table, rerun, RERUN_START, RERUN_END, "rerun")
    return table.read()


def backfill_changed_days(spark: SparkSession, folder: str, table_path: str,
                          run_folder: str) -> DataFrame:
    """Bring a published table up to date by replacing only the days whose rows changed.

    Returns the changed days with their row counts and values before and after.
    """
    current = write_and_read(enriched_days(spark, folder, f"{run_folder}/current"),
                             f"{run_folder}/staged", partition_by=(loads.PARTITION_COLUMN,))
    table = loads.DayPartitionedTable(spark, table_path)
    report = write_and_read(loads.changed_days(spark.read.schema(current.schema).parquet(table_path), current),
                            f"{run_folder}/changed_days")
    days = [row[0] for row in report.select(loads.PARTITION_COLUMN).collect()]
    table.replace_range_days(current.where(F.col(loads.PARTITION_COLUMN).isin(*days)), days)
    return report


def changed_days_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Publish an early cut of the enrichment, then rerun the days that later exports changed."""
    run_folder = new_run_folder(spark, "changed_days_backfill")
    early = run_enrichment(spark, _early_raw(spark, folder, UPSERT_CUT), f"{run_folder}/early",
                           publish=False).result
    path = f"{run_folder}/served"
    loads.DayPartitionedTable(spark, path).replace_partitions(loads.with_purchase_day(early))
    return backfill_changed_days(spark, folder, path, run_folder)


def _checked(spark: SparkSession, folder: str, run_folder: str, days: tuple | None = None) -> DataFrame:
    """Enriched rows with the rules that each one breaks, all or those of purchase ``days`` (first, last)."""
    raw = read_all(spark, folder)
    keep = None if days is None else F.col("purchase_date").between(*map(F.lit, days))
    result = run_enrichment(spark, raw, run_folder, keep=keep, publish=days is None).result
    sellers = write_and_read(clean.clean_sellers(raw.shop_sellers).select("seller_id"),
                             f"{run_folder}/known_sellers")
    checked = quality.broken_rules(result, ENRICHED_RANGES, ["order_id", "seller_id"],
                                   checked_broadcast(sellers, MAX_BROADCAST_ROWS))
    return write_and_read(checked, f"{run_folder}/checked")


def gated_serving_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load enriched rows that pass every rule; the others go to quarantine with what they break."""
    run_folder = new_run_folder(spark, "gated_serving_load")
    return loads.gated_load(_checked(spark, folder, run_folder), f"{run_folder}/serving",
                            f"{run_folder}/quarantine")


def catch_up(spark: SparkSession, folder: str, serving: CatalogTable, quarantine: CatalogTable,
             start: dt.date, end: dt.date, run_folder: str, load: str) -> DataFrame:
    """Run the daily job for every day ``start..end`` and log what each day loaded.

    Inputs do not change during a catch-up, so the days are enriched together, from whole inputs. Each
    day's partition then switches to the rows that pass every rule; the others go to quarantine. A day
    without sales ends up empty in both tables, whatever they held before.
    """
    checked = _checked(spark, folder, run_folder, (start, end)).withColumn(
        loads.PARTITION_COLUMN, F.col("order_purchase_timestamp").cast("date"))
    days = [start + dt.timedelta(days=k) for k in range((end - start).days + 1)]
    passed = F.size("failed_rules") == 0
    serving.publish(checked.where(passed), days, load)
    quarantine.publish(checked.where(~passed), days, load)
    value = F.when(passed, F.col("total_order_value").cast("decimal(20,2)"))
    log = checked.groupBy(loads.PARTITION_COLUMN).agg(
        F.count("*").alias("enriched"), F.count_if(passed).alias("loaded"),
        F.count_if(~passed).alias("quarantined"), F.sum(value).cast("double").alias("revenue"))
    calendar = spark.createDataFrame([(day,) for day in days], f"{loads.PARTITION_COLUMN} date")
    return calendar.join(log, loads.PARTITION_COLUMN, "left").na.fill(0)


def outage_catch_up_run(spark: SparkSession, folder: str) -> DataFrame:
    """After an outage, run the daily job for each missed day; one row per day with what it loaded."""
    run_folder = new_run_folder(spark, "outage_catch_up_run")
    columns = StructType([*plan.seller_order_context(read_all(spark, folder)).schema.fields,
                          StructField("failed_rules", ArrayType(StringType())),
                          StructField(loads.PARTITION_COLUMN, DateType())])
    serving = CatalogTable(spark, f"{run_folder}/serving", StructType(
        [field for field in columns if field.name != "failed_rules"]), loads.PARTITION_COLUMN)
    quarantine = CatalogTable(spark, f"{run_folder}/quarantine", columns, loads.PARTITION_COLUMN)
    return catch_up(spark, folder, serving, quarantine, OUTAGE_START, OUTAGE_END, run_folder, "catch-up")


def serving_table_maintenance(spark: SparkSession, folder: str) -> DataFrame:
    """Fill the monthly serving table by many loads, then merge its files and refresh its statistics.

    Returns per purchase month the statistics after maintenance, and its files before and after.
    """
    run_folder = new_run_folder(spark, "serving_table_maintenance")
    result = loads.with_purchase_period(run_enrichment(spark, read_all(spark, folder), run_folder).result, "month")
    table = CatalogTable(spark, f"{run_folder}/served", result.schema, "purchase_month")
    for load in range(SEPARATE_LOADS):
        table.append(result.where(F.pmod(F.xxhash64("order_id"), F.lit(SEPARATE_LOADS)) == load))
    before = write_and_read(maintenance.file_bounds(table).groupBy("purchase_month")
                            .agg(F.count("*").alias("files_before")), f"{run_folder}/before")
    bounds = maintenance.maintain(table, "maintenance")
    sellers = table.read().groupBy("purchase_month").agg(F.countDistinct("seller_id").alias("sellers"))
    latitude, longitude = maintenance.LATITUDE, maintenance.LONGITUDE
    months = bounds.groupBy("purchase_month").agg(
        F.sum("rows").alias("rows"), F.min("min_order_purchase_timestamp").alias("first_purchase"),
        F.max("max_order_purchase_timestamp").alias("last_purchase"),
        F.min(f"min_{latitude}").alias("min_latitude"), F.max(f"max_{latitude}").alias("max_latitude"),
        F.min(f"min_{longitude}").alias("min_longitude"), F.max(f"max_{longitude}").alias("max_longitude"),
        F.count("*").alias("files_after"))
    return months.join(sellers, "purchase_month").join(before, "purchase_month").select(
        "purchase_month", "rows", "sellers", "first_purchase", "last_purchase", "min_latitude", "max_latitude",
        "min_longitude", "max_longitude", "files_before", "files_after")
