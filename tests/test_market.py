"""Market closes: as-of lookback and encounter-order fill, on dates built here."""

import datetime as dt

from orderlens.operators import market

FRI, SAT, SUN, MON = (dt.date(2017, 6, 2), dt.date(2017, 6, 3), dt.date(2017, 6, 4),
                      dt.date(2017, 6, 5))


def _quotes(spark, rows):
    return spark.createDataFrame(rows, "quote_date date, close double")


def test_encounter_and_asof_differ_as_documented(spark):
    quotes = _quotes(spark, [(FRI, 100.0), (MON, 110.0)])
    seen = spark.createDataFrame([(SUN, "a"), (MON, "b"), (SAT, "c"), (FRI, "d")],
                                 "purchase_date date, first_seen string")
    enc = {r.purchase_date: r.close for r in market.encounter_fill(seen, quotes).collect()}
    assert enc == {SUN: None, MON: 110.0, SAT: 110.0, FRI: 100.0}
    asof = {r.purchase_date: r.close for r in market.asof_close(seen, quotes).collect()}
    assert asof == {SUN: 100.0, MON: 110.0, SAT: 100.0, FRI: 100.0}


def test_lookback_limit(spark):
    quotes = _quotes(spark, [(dt.date(2017, 1, 1), 5.0), (dt.date(2017, 1, 2), None)])
    days = spark.createDataFrame([(dt.date(2017, 4, 1),), (dt.date(2017, 4, 2),)],
                                 "purchase_date date")
    got = {r.purchase_date: (r.close, r.source_date)
           for r in market.asof_close(days, quotes, lookback_days=90).collect()}
    # 2017-04-01 is 90 days after 2017-01-01; the null close of 2017-01-02 does not count.
    assert got[dt.date(2017, 4, 1)] == (5.0, dt.date(2017, 1, 1))
    assert got[dt.date(2017, 4, 2)] == (None, None)


def test_asof_matches_brute_force(spark, sf001):
    from orderlens.sources.tables import read_table
    quotes = market.ticker_quotes(read_table(spark, sf001, "index_quotes"))
    cal = market.daily_calendar(quotes, 90)
    series = {r.quote_date: r.close for r in quotes.collect() if r.close is not None}
    for r in cal.collect():
        best = max((d for d in series if d <= r.calendar_date
                    and (r.calendar_date - d).days <= 90), default=None)
        assert r.source_date == best
        assert r.close == (series[best] if best else None)


def test_empty_quotes_give_no_closes(spark):
    quotes = _quotes(spark, [])
    days = spark.createDataFrame([(MON,)], "purchase_date date")
    assert [r.close for r in market.asof_close(days, quotes).collect()] == [None]
    assert market.daily_calendar(quotes).count() == 0


def test_nan_close_counts_as_missing(spark):
    quotes = spark.createDataFrame(
        [("^GSPC", FRI, float("nan")), ("^GSPC", FRI, float("nan")), ("^GSPC", MON, 7.0)],
        "ticker string, quote_date date, close double")
    got = {r.quote_date: r.close for r in market.ticker_quotes(quotes).collect()}
    assert got == {FRI: None, MON: 7.0}
