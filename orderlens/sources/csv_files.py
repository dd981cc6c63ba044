"""CSV exports in and CSV results out.

Exports are read with every column as text and bound by header name (a supplied schema would bind
by position, and type inference would turn the zip prefix '01310' into 1310). A field equal to a
missing-value token becomes null; other text is kept exactly, spaces and case included. Typed
columns are then cast by name. Results are written headed, quoted where needed with inner quotes
doubled, without trimming, and with doubles as text that reads back to the same value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens import schemas
from orderlens.functions.time import parse_local_time, unparsable_time
from orderlens.settings import MISSING_VALUE_TOKENS

# Layout of exported_at in CSV exports: a UTC instant with microseconds.
EXPORTED_AT_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _null_tokens(c: Column, tokens=MISSING_VALUE_TOKENS) -> Column:
    return F.when(~c.isin(*tokens), c)


def read_text_csv(spark: SparkSession, path: str, multi_line: bool = False,
                  tokens=MISSING_VALUE_TOKENS) -> DataFrame:
    """A headed CSV with every column as text, named by the header, missing tokens as null.

    ``multi_line`` is needed only when quoted fields hold line breaks; it stops files from being
    split across tasks, so it is off by default.
    """
    df = (spark.read.option("header", True).option("inferSchema", False)
          .option("quote", '"').option("escape", '"').option("multiLine", multi_line)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .csv(path))
    return df.select(*[_null_tokens(F.col(f"`{c}`"), tokens).alias(c) for c in df.columns])


def _typed(c: str, dtype) -> Column:
    name = dtype.simpleString()
    if c == "exported_at" and name == "timestamp":
        return F.try_to_timestamp(F.concat(F.col(c), F.lit("+00:00")),
                                  F.lit(EXPORTED_AT_TEXT + "XXX")).alias(c)
    if name == "string":
        return F.col(c)
    return F.col(c).try_cast(dtype).alias(c)


def read_export_csv(spark: SparkSession, path: str, table: str,
                    multi_line: bool = False) -> DataFrame:
    """A CSV export of one raw table with that table's declared columns and types, by name.

    Columns of the declared schema that the file lacks are null; extra columns are dropped.
    """
    text = read_text_csv(spark, path, multi_line)
    schema: StructType = schemas.BY_TABLE[table]
    cols = []
    for field in schema.fields:
        if field.name in text.columns:
            cols.append(_typed(field.name, field.dataType))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return text.select(*cols)


def parse_export_times(orders: DataFrame,
                       columns=("order_purchase_timestamp", "order_delivered_customer_date"),
                       flags=("bad_purchase", "bad_delivery")) -> DataFrame:
    """Parse local time texts and flag the present-but-unparsable ones."""
    return orders.select(
        "order_id",
        *[parse_local_time(c).alias(c) for c in columns],
        *[unparsable_time(c).alias(f) for c, f in zip(columns, flags)],
    )


def write_csv(df: DataFrame, path: str, timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
              single_file: bool = False) -> None:
    """Write a headed CSV folder, replacing it. ``single_file`` funnels rows through one task,
    so it is meant for small outputs only."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("header", True).option("quote", '"')
     .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("timestampNTZFormat", timestamp_format)
     .option("timestampFormat", timestamp_format).csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType,
             timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Read back a headed CSV written by ``write_csv`` with the given types, bound by name."""
    text = (spark.read.option("header", True).option("inferSchema", False)
            .option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))
    cols = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        name = field.dataType.simpleString()
        if name == "timestamp_ntz":
            cols.append(F.to_timestamp_ntz(c, F.lit(timestamp_format)).alias(field.name))
        elif name == "string":
            cols.append(c.alias(field.name))
        else:
            cols.append(c.cast(field.dataType).alias(field.name))
    return text.select(*cols)
