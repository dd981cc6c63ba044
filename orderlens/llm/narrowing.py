"""Drop rows that cannot join before they are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hash buckets that a join is told about, one bit each: 8 MB are broadcast at most, whatever the data's size.
BUCKETS = 1 << 26


def keep_likely_matches(rows: DataFrame, key: Column, keys: DataFrame, name: str, *,
                        others: bool = False) -> DataFrame:
    """Keep the rows whose ``key`` falls in a hash bucket of some value of ``keys[name]``.

    No row that has a partner in ``keys`` is lost; a few others stay, so a join must follow. The more
    distinct keys there are, the less is dropped. With ``others`` exactly the other rows are kept.
    """
    def bucket(column: Column) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(BUCKETS)) + 1

    held = keys.select(bucket(F.col(name)).alias("__bucket"))
    bits = held.groupBy(F.bitmap_bucket_number("__bucket").alias("__part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("__bucket")).alias("__bits"))
    place = F.bitmap_bit_position(bucket(key))
    byte = F.conv(F.hex(F.substring("__bits", (place / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    is_set = byte.bitwiseAND(F.pow(F.lit(2), place % 8).cast("int")) != 0
    return rows.join(F.broadcast(bits), (F.bitmap_bucket_number(bucket(key)) == F.col("__part")) & is_set,
                     "left_anti" if others else "left_semi")
