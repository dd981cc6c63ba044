"""Tables whose partitions switch one at a time: upserts, reruns, catch-ups and maintenance."""

import datetime as dt

import pytest

from orderlens.jobs import loads as load_jobs
from orderlens.plans import maintenance
from orderlens.plans.catalog_table import CatalogTable
from orderlens.storage import new_run_folder

KEYS = ["order_id", "seller_id"]


def _table(spark, rows, column="purchase_date"):
    table = CatalogTable(spark, new_run_folder(spark, "test") + "/t", rows.schema, column)
    table.publish(rows, [], "first")
    return table


def _files(table):
    return {r[0] for r in table.read().select("_metadata.file_path").distinct().collect()}


class Stopping:
    """A session that is lost after some statements, to stop a load halfway."""

    def __init__(self, spark, statements):
        self.spark, self.left = spark, statements

    def __getattr__(self, name):
        return getattr(self.spark, name)

    def sql(self, text):
        if text.startswith("ALTER"):
            self.left -= 1
            if self.left < 0:
                raise RuntimeError("the load is stopped")
        return self.spark.sql(text)


def test_jobs_accept_tables_without_rows(spark, tmp_path):
    from orderlens import schemas

    for name, schema in schemas.BY_TABLE.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (load_jobs.partition_overwrite, load_jobs.daily_incremental_run, load_jobs.backfill_range,
                load_jobs.upsert_by_key, load_jobs.monthly_partition_load, load_jobs.changed_days_backfill,
                load_jobs.serving_table_maintenance):
        assert job(spark, str(tmp_path)).count() == 0
    assert {r.enriched for r in load_jobs.outage_catch_up_run(spark, str(tmp_path)).collect()} == {0}
