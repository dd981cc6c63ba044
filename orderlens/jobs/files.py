"""File jobs: the enriched result and the located totals as headed CSV, and the whole job run
from CSV exports."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampNTZType

from orderlens.jobs.enrichment import order_seller_geo
from orderlens.plans.run import run_enrichment
from orderlens.schemas import ENRICHED_COLUMNS, LOCATED_COLUMNS
from orderlens.sources import csv_files
from orderlens.sources.tables import RawTables, read_all, read_table
from orderlens.storage import new_run_folder

log = logging.getLogger(__name__)

# Timestamps of the enriched CSV are UTC and say so.
UTC_TEXT = "yyyy-MM-dd HH:mm:ss'+00:00'"
LOCAL_TEXT = "yyyy-MM-dd HH:mm:ss"

EXPORT_TABLES = ("shop_sellers", "order_lines", "shop_orders", "zip_points", "shop_customers")


def _schema(columns) -> StructType:
    types = {"order_purchase_timestamp": TimestampNTZType(),
             "order_delivered_customer_date": TimestampNTZType(),
             "order_id": StringType(), "seller_id": StringType()}
    return StructType([StructField(c, types.get(c, DoubleType()), True) for c in columns])


ENRICHED_SCHEMA = _schema(ENRICHED_COLUMNS)
LOCATED_SCHEMA = _schema(LOCATED_COLUMNS)


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Located totals written as one headed CSV folder (replacing it) and read back typed."""
    path = new_run_folder(spark, "csv_sink") + "/order_seller_geo"
    csv_files.write_csv(order_seller_geo(spark, folder), path, LOCAL_TEXT)
    return csv_files.read_csv(spark, path, LOCATED_SCHEMA, LOCAL_TEXT)


def export_enriched_csv(result: DataFrame, path: str) -> DataFrame:
    """Write enriched rows as headed CSV with UTC-marked timestamps and read the folder back."""
    csv_files.write_csv(result.select(*ENRICHED_COLUMNS), path, UTC_TEXT)
    return csv_files.read_csv(result.sparkSession, path, ENRICHED_SCHEMA, UTC_TEXT)


def export_seller_order_context_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The enrichment job with its result also published as a headed CSV folder."""
    run_folder = new_run_folder(spark, "export_csv")
    result = run_enrichment(spark, read_all(spark, folder), run_folder).result
    return export_enriched_csv(result, f"{run_folder}/csv")


def enrich_csv_exports(spark: SparkSession, exports: Mapping[str, str], lookup_folder: str,
                       output: str, multi_line: bool = False) -> DataFrame:
    """The enrichment run on files: five CSV exports and the quote and weather tables in, one CSV out.

    ``exports`` maps each export table name to its CSV path; index quotes and cached weather are
    read as parquet from ``lookup_folder``. Row counts per table are logged by the run.
    """
    tables = {name: csv_files.read_export_csv(spark, exports[name], name, multi_line)
              for name in EXPORT_TABLES}
    raw = RawTables(
        shop_orders=tables["shop_orders"], order_lines=tables["order_lines"],
        shop_customers=tables["shop_customers"], shop_sellers=tables["shop_sellers"],
        zip_points=tables["zip_points"],
        index_quotes=read_table(spark, lookup_folder, "index_quotes"),
        weather_responses=read_table(spark, lookup_folder, "weather_responses"),
    )
    run = run_enrichment(spark, raw, output + "/tables")
    for row in run.row_audit.collect():
        log.info("%s: %d rows read, %d after cleaning", row["table_name"], row["rows_in"],
                 row["rows_out"])
    return export_enriched_csv(run.result, output + "/csv")


def unparsable_counts(times: DataFrame) -> DataFrame:
    """Per parsed time column, the number of present but unparsable texts."""
    return times.agg(F.count_if("bad_purchase").alias("bad_purchase"),
                     F.count_if("bad_delivery").alias("bad_delivery"))
