"""Data-quality checks. Each returns rows (check, subject, violations, passed).

Checks over one table run as a single aggregate pass; the per-rule counts are then turned into
rows with ``inline``, so a report of many rules still scans its table once.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.weather import with_delivery_cell

log = logging.getLogger(__name__)


def _rows(df: DataFrame, rules: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Count each rule's violations in one aggregate and return one row per rule."""
    counts = df.agg(*[F.count_if(bad).alias(f"_v{i}") for i, (_, _, bad) in enumerate(rules)])
    entries = F.array(*[
        F.struct(F.lit(check).alias("check"), F.lit(subject).alias("subject"),
                 F.col(f"_v{i}").alias("violations"))
        for i, (check, subject, _) in enumerate(rules)
    ])
    return counts.select(F.inline(entries)).withColumn("passed", F.col("violations") == 0)


def _missing(col: str, dtype: str) -> Column:
    c = F.col(col)
    if dtype in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def not_null(df: DataFrame, columns: Sequence[str], prefix: str = "") -> DataFrame:
    """Nulls per column (a NaN counts as null); subject is ``prefix + column``."""
    types = dict(df.dtypes)
    return _rows(df, [("not_null", prefix + c, _missing(c, types[c])) for c in columns])


def _outside(col: str, lo: float | None, hi: float | None, strict_lo: bool) -> Column:
    """Whether a value is missing or outside ``[lo, hi]``; ``strict_lo`` excludes ``lo`` itself."""
    c = F.col(col)
    ok = ~F.isnan(c)
    if lo is not None:
        ok = ok & ((c > lo) if strict_lo else (c >= lo))
    if hi is not None:
        ok = ok & (c <= hi)
    return ~F.coalesce(ok, F.lit(False))


def value_ranges(df: DataFrame, rules: Sequence[tuple[str, float | None, float | None, bool]]
                 ) -> DataFrame:
    """Rows outside ``[lo, hi]`` per column; ``strict_lo`` makes the lower bound exclusive.

    Each rule is (column, lo, hi, strict_lo); a missing bound is open.
    """
    checks = [("range", rule[0], _outside(*rule)) for rule in rules]
    return _rows(df, checks)


def row_count(df: DataFrame, subject: str, lo: int | Column = 1,
              hi: int | Column | None = None) -> DataFrame:
    """One row: violations = 1 when the row count is outside [lo, hi]; ``rows`` is the count."""
    n = F.count(F.lit(1))
    ok = n >= lo
    if hi is not None:
        ok = ok & (n <= hi)
    return df.agg(
        F.lit("row_count").alias("check"), F.lit(subject).alias("subject"),
        F.when(ok, 0).otherwise(1).cast("bigint").alias("violations"),
        n.alias("rows"),
    ).select("check", "subject", "violations", (F.col("violations") == 0).alias("passed"),
             "rows")


def orphans(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str,
            subject: str) -> DataFrame:
    """Child rows whose non-null key has no parent row; nulls are never orphans.

    Rows are counted per key before the join, so a key that very many rows hold is one row there.
    """
    keys = parent.select(F.col(parent_col).alias("_k")).where(F.col("_k").isNotNull())
    used = child.where(F.col(child_col).isNotNull()).groupBy(child_col).agg(F.count("*").alias("_n"))
    missing = used.join(keys, F.col(child_col) == F.col("_k"), "left_anti")
    return missing.agg(F.lit("referential").alias("check"), F.lit(subject).alias("subject"),
                       F.coalesce(F.sum("_n"), F.lit(0)).alias("violations")) \
        .withColumn("passed", F.col("violations") == 0)


def unique_key(df: DataFrame, keys: Sequence[str], subject: str) -> DataFrame:
    """Number of key values held by more than one row."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1)
    return dup.agg(F.lit("unique_key").alias("check"), F.lit(subject).alias("subject"),
                   F.count(F.lit(1)).alias("violations")) \
        .withColumn("passed", F.col("violations") == 0)


def union_checks(*parts: DataFrame) -> DataFrame:
    """Stack check results into one (check, subject, violations, passed) table."""
    cols = ["check", "subject", "violations", "passed"]
    out = parts[0].select(*cols)
    for p in parts[1:]:
        out = out.unionByName(p.select(*cols))
    return out


def alert_failures(report: DataFrame, raise_on_failure: bool = False) -> None:
    """Log every failed check; optionally fail the run. The report is small (one row per check)."""
    failed = report.where(~F.col("passed")).collect()
    for row in failed:
        log.warning("data-quality check failed: %s %s (%d violations)", row["check"],
                    row["subject"], row["violations"])
    if failed and raise_on_failure:
        raise RuntimeError(f"{len(failed)} data-quality checks failed")


def _measures(temperature: str, precipitation: str) -> Column:
    """Two rows per row: (measure, value) of its temperature and of its precipitation."""
    return F.inline(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(col).alias("value"))
        for name, col in (("temperature", temperature), ("precipitation", precipitation))]))


def weather_bounds(daily: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Expected range of each weather measure per grid cell and calendar month, all years together.

    ``low`` and ``high`` lie ``deviations`` sample standard deviations from the mean, and rain is
    never expected below 0. With fewer than two values there is no expectation: both are null.
    """
    values = daily.select("latitude", "longitude", F.month("obs_date").alias("month"),
                          _measures("mean_temp", "precipitation"))
    spread = F.stddev_samp("value") * deviations
    enough = F.count("value") >= 2
    low = F.when(F.col("measure") == "precipitation", 0.0).otherwise(F.avg("value") - spread)
    return values.groupBy("latitude", "longitude", "month", "measure").agg(
        F.when(enough, low).alias("low"), F.when(enough, F.avg("value") + spread).alias("high"))


def weather_by_location(result: DataFrame, bounds: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Enriched rows whose weather is outside its cell's bounds, per cell, delivery month and measure."""
    cells = with_delivery_cell(result).select(
        F.col("cell_latitude").alias("latitude"), F.col("cell_longitude").alias("longitude"),
        F.month("order_delivered_customer_date").alias("month"),
        _measures("delivery_date_mean_temp", "delivery_date_precipitation_sum"))
    keys = ["latitude", "longitude", "month", "measure"]
    # Equal values are counted once each before the join, which keeps a busy cell small there.
    outside = ((F.col("value") < F.col("low") - tolerance)
               | (F.col("value") > F.col("high") + tolerance))
    return (cells.groupBy(*keys, "value").agg(F.count("*").alias("n")).join(bounds, keys, "left")
            .groupBy(*keys, "low", "high")
            .agg(F.sum("n").alias("rows"),
                 F.sum(F.when(outside, F.col("n")).otherwise(0)).alias("violations"))
            .withColumn("passed", F.col("violations") == 0))


def broken_rules(rows: DataFrame, ranges: Sequence[tuple[str, float | None, float | None, bool]],
                 keys: Sequence[str], known_sellers: DataFrame) -> DataFrame:
    """Distinct ``rows`` with ``failed_rules``, the names of the rules each one breaks, sorted.

    A rule is a column's name (its value is out of range), ``repeated_key`` (another distinct row
    has the same ``keys``, so all of them fail) or ``unknown_seller``. ``known_sellers`` holds one row
    per seller.
    """
    distinct = rows.distinct()
    shared = F.count("*").over(Window.partitionBy(*keys)) > 1
    known = known_sellers.select("seller_id", F.lit(True).alias("_known"))
    checks = [F.when(_outside(*rule), F.lit(rule[0])) for rule in ranges]
    checks += [F.when(F.col("_shared"), F.lit("repeated_key")),
               F.when(F.col("_known").isNull(), F.lit("unknown_seller"))]
    return (distinct.withColumn("_shared", shared).join(known, "seller_id", "left")
            .select(*rows.columns, F.array_sort(F.array_compact(F.array(*checks))).alias("failed_rules")))
