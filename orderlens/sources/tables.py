"""Read the raw export tables of a folder with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderlens import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` binding the declared schema of that table by name."""
    schema = schemas.BY_TABLE.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RawTables:
    """The seven raw tables of one export folder, each a lazy scan."""

    shop_orders: DataFrame
    order_lines: DataFrame
    shop_customers: DataFrame
    shop_sellers: DataFrame
    zip_points: DataFrame
    index_quotes: DataFrame
    weather_responses: DataFrame

    def with_(self, **changes) -> "RawTables":
        """A copy with some tables replaced (for example by filtered versions)."""
        values = {name: getattr(self, name) for name in self.__dataclass_fields__}
        values.update(changes)
        return RawTables(**values)


def read_all(spark: SparkSession, folder: str) -> RawTables:
    """Lazy scans of every raw table in ``folder``; nothing is read until an action."""
    return RawTables(**{name: read_table(spark, folder, name) for name in schemas.BY_TABLE})
