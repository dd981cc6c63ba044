"""Index close lookups: a deduplicated quote series, the as-of daily calendar, encounter-order fill.

The daily calendar is built from the quote table alone: one row per calendar day of the quote span
(plus the lookback), holding the close of the last quote on or before that day within the
lookback. Its size is bounded by the calendar, not by the order data, so facts attach it with a
plain equi-join on the day. The as-of step is a running ``last(..., ignorenulls)`` per ticker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.settings import MARKET_LOOKBACK_DAYS, MARKET_TICKER


def ticker_quotes(quotes: DataFrame, ticker: str = MARKET_TICKER) -> DataFrame:
    """One row per quote day of ``ticker``: (quote_date, close). Repeated quote rows are copies;
    a NaN close counts as missing."""
    close = F.nanvl(F.col("close"), F.lit(None).cast("double"))
    return (
        quotes.where(F.col("ticker") == F.lit(ticker))
        .groupBy("quote_date")
        .agg(F.max(close).alias("close"))
    )


def quote_source(quotes: DataFrame, first_day, last_day, ticker: str = MARKET_TICKER,
                 lookback_days: int = MARKET_LOOKBACK_DAYS) -> DataFrame:
    """Quotes of ``ticker`` with a close, from ``first_day - lookback`` to ``last_day``.

    The bounds may be literals or scalar-subquery columns; either way the filter is evaluated
    before the deduplicating aggregate and reaches the parquet scan as a range on quote_date.
    """
    lo = F.date_sub(F.lit(first_day) if not hasattr(first_day, "alias") else first_day,
                    lookback_days)
    hi = F.lit(last_day) if not hasattr(last_day, "alias") else last_day
    window = quotes.where(
        (F.col("ticker") == F.lit(ticker)) & F.col("close").isNotNull()
        & (F.col("quote_date") >= lo) & (F.col("quote_date") <= hi)
    )
    return ticker_quotes(window, ticker)


def _asof(days: DataFrame, quotes: DataFrame, day_col: str, lookback_days: int) -> DataFrame:
    """For each row of ``days``: the last non-null close on or before the day within the lookback."""
    hits = quotes.where(F.col("close").isNotNull()).select(
        F.col("quote_date").alias("_day"), F.lit(0).alias("_kind"),
        F.struct(F.col("quote_date").alias("source_date"), "close").alias("_hit"))
    asks = days.select(F.col(day_col).alias("_day"), F.lit(1).alias("_kind"),
                       F.lit(None).cast("struct<source_date:date,close:double>").alias("_hit"))
    w = (Window.partitionBy(F.lit(0)).orderBy("_day", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seen = (
        hits.unionByName(asks)
        .withColumn("_last", F.last("_hit", ignorenulls=True).over(w))
        .where(F.col("_kind") == 1)
    )
    in_reach = F.datediff(F.col("_day"), F.col("_last.source_date")) <= lookback_days
    return seen.select(
        F.col("_day").alias(day_col),
        F.when(in_reach, F.col("_last.close")).alias("close"),
        F.when(in_reach, F.col("_last.source_date")).alias("source_date"),
    )


def daily_calendar(quotes: DataFrame, lookback_days: int = MARKET_LOOKBACK_DAYS,
                   extend_days: int = 0) -> DataFrame:
    """One row per day from the first to the last quote day (plus ``extend_days``).

    ``quotes`` is a (quote_date, close) series. A day gets the close of the latest quote on or
    before it and at most ``lookback_days`` earlier, ignoring null closes, and that quote's date;
    both are null when there is none.
    """
    span = quotes.agg(F.min("quote_date").alias("lo"), F.max("quote_date").alias("hi"))
    days = span.select(F.explode(F.sequence(
        F.col("lo"), F.date_add(F.col("hi"), extend_days))).alias("calendar_date"))
    return _asof(days, quotes, "calendar_date", lookback_days)


def asof_close(dates: DataFrame, quotes: DataFrame, date_col: str = "purchase_date",
               lookback_days: int = MARKET_LOOKBACK_DAYS) -> DataFrame:
    """As-of close for each distinct day in ``dates[date_col]``: (date, close, source_date)."""
    return _asof(dates.select(date_col).distinct(), quotes, date_col, lookback_days)


def distinct_purchase_dates(facts: DataFrame, date_col: str = "purchase_date") -> DataFrame:
    """Distinct purchase days with the smallest order id of each (the encounter order)."""
    return facts.groupBy(date_col).agg(F.min("order_id").alias("first_seen"))


def purchase_date_bounds(facts: DataFrame, date_col: str = "purchase_date") -> DataFrame:
    """One row: first purchase day, the day after the last, and the number of distinct days."""
    return facts.agg(
        F.min(date_col).alias("start_date"),
        F.date_add(F.max(date_col), 1).alias("end_exclusive"),
        F.count_distinct(date_col).alias("n_dates"),
    )


def encounter_fill(first_seen: DataFrame, quotes: DataFrame,
                   date_col: str = "purchase_date") -> DataFrame:
    """Forward fill over days in order of first appearance (encounter order).

    ``first_seen`` has one row per day with the order id that first showed it. Walking days in that
    order, a day with a quote sets the carried value to its close (a null close sets null) and each
    day takes the value after its step. Days seen before any quote get null; a day can get a later
    day's price. The walk is over distinct days only, a set bounded by the calendar.
    """
    exact = quotes.select(F.col("quote_date").alias(date_col),
                          F.struct(F.col("close")).alias("_quote"))
    w = (Window.partitionBy(F.lit(0)).orderBy("first_seen")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        first_seen.join(exact, date_col, "left")
        .withColumn("close", F.last("_quote", ignorenulls=True).over(w)["close"])
        .select(date_col, "first_seen", "close")
    )
