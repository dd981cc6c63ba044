"""Loads: partition replacement, backfills, daily replays, upserts, retention, conform, JDBC."""

import datetime as dt
import uuid

import pytest

from orderlens.jobs import loads as load_jobs
from orderlens.storage import new_run_folder

SCHEMA = ("order_id string, seller_id string, order_purchase_timestamp timestamp_ntz, "
          "order_delivered_customer_date timestamp_ntz, total_order_value double, "
          "market_sentiment_on_purchase_date double, delivery_location_latitude double, "
          "delivery_location_longitude double, delivery_date_mean_temp double, "
          "delivery_date_precipitation_sum double")


def _row(oid, seller, day, value=10.0, lat=-23.5, lng=-46.6, close=2400.0):
    ts = dt.datetime.combine(day, dt.time(12, 0))
    return (oid, seller, ts, ts + dt.timedelta(days=3), value, close, lat, lng, 20.0, 1.0)


D1, D2, D3 = dt.date(2017, 1, 1), dt.date(2017, 1, 2), dt.date(2017, 1, 3)


def _content(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_replay_equals_backfill_and_restarts(spark, sf001):
    start, end = dt.date(2017, 2, 1), dt.date(2017, 2, 6)
    run = new_run_folder(spark, "test")
    looped = _content(load_jobs.replay_daily_runs(spark, sf001, f"{run}/loop", start, end,
                                                  f"{run}/w1"))
    again = _content(load_jobs.replay_daily_runs(spark, sf001, f"{run}/loop", start, end,
                                                 f"{run}/w2", resume_from=dt.date(2017, 2, 4)))
    backfilled = _content(load_jobs.backfill(spark, sf001, f"{run}/bf", start, end, f"{run}/w3"))
    assert looped == again == backfilled
    assert len(looped) > 0
