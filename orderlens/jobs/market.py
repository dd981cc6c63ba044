"""Market jobs: the batch's purchase days, quote window, as-of and encounter-order closes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.jobs.enrichment import utc_facts
from orderlens.operators import market
from orderlens.settings import MARKET_LOOKBACK_DAYS, MARKET_TICKER
from orderlens.sources.tables import read_table


def distinct_purchase_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct UTC purchase days of the batch with the smallest order id of each."""
    return market.distinct_purchase_dates(utc_facts(spark, folder))


def purchase_date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """First UTC purchase day, the day after the last, and the number of distinct days."""
    return market.purchase_date_bounds(utc_facts(spark, folder))


def market_quote_source(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes of the index that the batch needs: from the first purchase day minus the lookback
    to the last purchase day, with a close.

    The two bounds come from one aggregate over the facts (a single row), and enter the quote
    filter as literals, so the date range reaches the parquet scan of the quotes.
    """
    bounds = market.purchase_date_bounds(utc_facts(spark, folder)).first()
    quotes = read_table(spark, folder, "index_quotes")
    if bounds["start_date"] is None:
        return market.ticker_quotes(quotes.where(F.lit(False)))
    last = bounds["end_exclusive"] - dt.timedelta(days=1)
    return market.quote_source(quotes, bounds["start_date"], last, MARKET_TICKER,
                               MARKET_LOOKBACK_DAYS)


def market_daily_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """As-of close for every day from the first to the last quote day of the index."""
    quotes = market.ticker_quotes(read_table(spark, folder, "index_quotes"), MARKET_TICKER)
    return market.daily_calendar(quotes, MARKET_LOOKBACK_DAYS)


def market_asof_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """As-of close and its quote day for each distinct UTC purchase day of the batch."""
    dates = market.distinct_purchase_dates(utc_facts(spark, folder))
    quotes = market.ticker_quotes(read_table(spark, folder, "index_quotes"), MARKET_TICKER)
    return market.asof_close(dates, quotes, "purchase_date", MARKET_LOOKBACK_DAYS)


def market_forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Closes carried over purchase days in order of first appearance (encounter order)."""
    dates = market.distinct_purchase_dates(utc_facts(spark, folder))
    quotes = market.ticker_quotes(read_table(spark, folder, "index_quotes"), MARKET_TICKER)
    return market.encounter_fill(dates, quotes)


def market_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each converted row's UTC purchase day with the close quoted exactly that day, unfilled."""
    facts = utc_facts(spark, folder)
    quotes = market.ticker_quotes(read_table(spark, folder, "index_quotes"), MARKET_TICKER)
    exact = quotes.select(F.col("quote_date").alias("purchase_date"), "close")
    return facts.join(exact, "purchase_date", "left").select(
        "order_id", "seller_id", "purchase_date", "close")
