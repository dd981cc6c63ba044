"""A partitioned catalog table whose partitions switch to new rows one at a time.

A load writes its rows in full to a folder of its own. Only then the catalog is told, partition by
partition, where the new files are. Whoever reads meanwhile, and whatever stops the load, finds each
partition either as it was or as the load leaves it. Earlier folders are left for the storage's own
clean-up. With a persistent metastore the table outlives the session.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.storage import write_partitioned
from orderlens.streaming.tables import path_exists

# Partitions that a load switches at the same time.
SWITCHES_AT_ONCE = 8


class CatalogTable:
    """The table ``name`` (by default one named after ``path``), partitioned by the date ``column``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, column: str,
                 name: str | None = None) -> None:
        self.spark, self.path, self.column = spark, path.rstrip("/"), column
        self.name = name or "orderlens_" + hashlib.sha1(self.path.encode()).hexdigest()[:16]
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet "
                  f"PARTITIONED BY (`{column}`) LOCATION '{self.path}/appended'")

    def read(self) -> DataFrame:
        """The table as it is now; without any rows it still has its columns."""
        return self.spark.table(self.name)

    def values(self) -> set[str]:
        """The partitions that the table has, as text."""
        return {row[0].partition("=")[2] for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()}

    def append(self, rows: DataFrame) -> None:
        """Add files with ``rows`` to the partitions where they belong."""
        rows.select(self.read().columns).write.insertInto(self.name)

    def publish(self, rows: DataFrame, values: Iterable, load: str, *, laid_out: bool = False) -> None:
        """Make the partitions ``values`` hold exactly ``rows``; one without rows is dropped.

        ``load`` names the load. If it was stopped after its rows had been written, the same call
        finishes it from those, without computing ``rows`` again. Rows that are ``laid_out`` are written
        as they are divided among tasks.
        """
        folder = f"{self.path}/loads/{load}"
        if not path_exists(self.spark, f"{folder}/_SUCCESS"):
            rows = rows.select(self.read().columns)
            if laid_out:
                rows.write.mode("overwrite").partitionBy(self.column).parquet(folder)
            else:
                write_partitioned(rows, folder, (self.column,))
        written = self.spark.read.schema(self.read().schema).parquet(folder).select(self.column).distinct()
        filled, held = {str(row[0]) for row in written.collect()}, self.values()

        def at(value: str) -> str:
            return f"PARTITION (`{self.column}` = '{value}')"

        def where(value: str) -> str:
            return f"LOCATION '{folder}/{self.column}={value}'"

        new = " ".join(f"{at(value)} {where(value)}" for value in sorted(filled - held))
        if new:
            self.spark.sql(f"ALTER TABLE {self.name} ADD {new}")
        with ThreadPoolExecutor(SWITCHES_AT_ONCE) as pool:
            list(pool.map(lambda value: self.spark.sql(f"ALTER TABLE {self.name} {at(value)} SET {where(value)}"),
                          sorted(filled & held)))
        for value in sorted(({str(value) for value in values} - filled) & held):
            self.spark.sql(f"ALTER TABLE {self.name} DROP {at(value)}")
        self.spark.catalog.refreshTable(self.name)


def upsert(table: CatalogTable, updates: DataFrame, keys: list[str], load: str) -> None:
    """Let ``updates`` replace the stored rows of equal ``keys``; other rows stay.

    Only the partitions of the update rows, and those with rows whose key is updated, are written anew.
    Stored rows without an update are the same before and after, so a load that stopped halfway can
    also be started afresh. ``updates`` is read more than once: pass a stored table.
    """
    stored, hit = table.read(), updates.select(*keys).distinct()
    touched = (stored.select(*keys, table.column).join(hit, keys, "left_semi").select(table.column)
               .union(updates.select(table.column)).distinct())
    values = [row[0] for row in touched.collect()]
    kept = stored.where(F.col(table.column).isin(*values)).join(hit, keys, "left_anti")
    table.publish(updates.unionByName(kept), values, load)


def replace_rows(table: CatalogTable, rows: DataFrame, old: Column, values: Iterable, load: str) -> None:
    """Put ``rows`` in the place of the stored rows that meet ``old``, all within partitions ``values``."""
    values = list(values)
    kept = table.read().where(F.col(table.column).isin(*values) & ~old)
    table.publish(rows.unionByName(kept), values, load)
