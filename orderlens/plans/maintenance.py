"""Regular maintenance of a served table: merged files, laid out by place, and fresh statistics.

Many loads leave many small files. Maintenance writes each partition anew in few files, sorted by a
space-filling key, so that a file covers a small area, and notes each file's bounds. A search by area
then opens only the files whose bounds it meets. Partitions with no more files than they need stay.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.plans.catalog_table import CatalogTable
from orderlens.settings import LATITUDE_RANGE, LONGITUDE_RANGE
from orderlens.storage import write_and_read

ROWS_PER_FILE = 1_000_000

# Steps per coordinate of the space-filling key, as a power of two.
KEY_BITS = 16

LATITUDE, LONGITUDE = "delivery_location_latitude", "delivery_location_longitude"
LOOKUP_COLUMNS = ("seller_id", "order_purchase_timestamp", LATITUDE, LONGITUDE)


def place_key(latitude: str, longitude: str) -> Column:
    """A number that is close for close places: the bits of both coordinates in turn."""
    def steps(name: str, bounds: tuple[float, float]) -> Column:
        share = (F.col(name) - bounds[0]) / (bounds[1] - bounds[0])
        return F.least(F.floor(share * (1 << KEY_BITS)), F.lit((1 << KEY_BITS) - 1))

    def bit(number: Column, k: int, place: int) -> Column:
        return F.shiftleft(F.shiftright(number, k).bitwiseAND(F.lit(1)), place)

    lat, lng = steps(latitude, LATITUDE_RANGE), steps(longitude, LONGITUDE_RANGE)
    return reduce(Column.bitwiseOR, [part for k in range(KEY_BITS)
                                     for part in (bit(lat, k, 2 * k + 1), bit(lng, k, 2 * k))])


def file_bounds(table: CatalogTable) -> DataFrame:
    """Per data file: its partition, its number of rows, and the range of each lookup column."""
    ranges = [f(name).alias(f"{word}_{name}") for name in LOOKUP_COLUMNS for word, f in (("min", F.min), ("max", F.max))]
    return (table.read().withColumn("file", F.col("_metadata.file_path")).groupBy(table.column, "file")
            .agg(F.count("*").alias("rows"), *ranges))


def merge_files(table: CatalogTable, load: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write partitions that have more files than their rows need anew, sorted by place.

    A busy place is spread over several files, as equal keys are told apart by a hash of the row.
    """
    needed = F.ceil(F.col("rows") / rows_per_file).cast("int")
    sizes = (table.read().groupBy(table.column)
             .agg(F.count("*").alias("rows"), F.countDistinct("_metadata.file_path").alias("files"))
             .where(F.col("files") > needed).select(table.column, needed.alias("needed")).collect())
    if not sizes:
        return
    order = [place_key(LATITUDE, LONGITUDE), F.xxhash64("order_id", "seller_id")]
    # Partitions of one file share a shuffle in which each has a task of its own: a union of frames with one
    # task each would run as one task over all of them.
    small = [value for value, files in sizes if files == 1]
    parts = [table.read().where(F.col(table.column) == F.lit(value)).repartitionByRange(files, *order)
             for value, files in sizes if files > 1]
    if small:
        place = F.array_position(F.array(*map(F.lit, small)), F.col(table.column)) - 1
        parts.append(table.read().where(F.col(table.column).isin(*small))
                     .repartitionById(len(small), place.cast("int")))
    parts = [rows.sortWithinPartitions(table.column, *order) for rows in parts]
    table.publish(reduce(DataFrame.union, parts), [value for value, _ in sizes], load, laid_out=True)


def maintain(table: CatalogTable, load: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Merge files, refresh the catalog's column statistics, and return the new ``file_bounds``, stored."""
    merge_files(table, load, rows_per_file)
    table.spark.sql(f"ANALYZE TABLE {table.name} COMPUTE STATISTICS FOR COLUMNS {', '.join(LOOKUP_COLUMNS)}")
    return write_and_read(file_bounds(table), f"{table.path}/bounds/{load}")


def files_in_box(bounds: DataFrame, box: tuple[float, float, float, float]) -> list[str]:
    """The files that can hold rows of a delivery box (south, north, west, east)."""
    south, north, west, east = box
    meets = ((F.col(f"max_{LATITUDE}") >= south) & (F.col(f"min_{LATITUDE}") <= north)
             & (F.col(f"max_{LONGITUDE}") >= west) & (F.col(f"min_{LONGITUDE}") <= east))
    return [row.file for row in bounds.where(meets).select("file").collect()]


def rows_in_box(table: CatalogTable, bounds: DataFrame, box: tuple[float, float, float, float]) -> DataFrame:
    """The table's rows with a delivery place in ``box``, from the files that can hold them only.

    ``bounds`` must be from after the last load.
    """
    return table.read().where(
        F.col("_metadata.file_path").isin(files_in_box(bounds, box))
        & F.col(LATITUDE).between(*box[:2]) & F.col(LONGITUDE).between(*box[2:]))
