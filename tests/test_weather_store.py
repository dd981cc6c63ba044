"""Fetched weather: what is requested, what is kept, and which rows it brings back."""

import datetime as dt
import json
import os
import sys
from collections import Counter

import pytest
from pyspark import cloudpickle

from orderlens import schemas
from orderlens.operators import weather
from orderlens.sources.weather_store import WeatherStore
from orderlens.storage import new_run_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NEEDED = "latitude double, longitude double, obs_date date"
NORTH, SOUTH = (-10.125, -50.125), (-23.625, -46.625)


class Archive:
    """A made-up service that answers every day of a span and notes each request in a folder."""

    def __init__(self, folder, stop_at=None):
        self.folder, self.stop_at = folder, stop_at

    def __call__(self, url, params, timeout):
        if self.stop_at == params["start_date"]:
            raise SystemExit("the worker is lost")
        with open(f"{self.folder}/requests", "a") as log:
            log.write(f"{params['latitude']} {params['start_date']} {params['end_date']}\n")
        start, end = (dt.date.fromisoformat(params[name]) for name in ("start_date", "end_date"))
        days = [str(start + dt.timedelta(days=k)) for k in range((end - start).days + 1)]
        return 200, json.dumps({"daily": {"time": days, "temperature_2m_mean": [25.0] * len(days),
                                          "precipitation_sum": [None] * len(days)}})

    def requests(self):
        with open(f"{self.folder}/requests") as log:
            return Counter(log.read().splitlines())


@pytest.fixture
def responses(spark):
    body = json.dumps({"daily": {"time": ["2017-01-01"], "temperature_2m_mean": [20.0],
                                 "precipitation_sum": [0.0]}})
    return spark.createDataFrame(
        [("r1", *SOUTH, dt.date(2017, 1, 1), dt.date(2017, 3, 31), "America/Sao_Paulo",
          dt.datetime(2017, 4, 5, tzinfo=dt.timezone.utc), 1, 200, body)], schemas.WEATHER_RESPONSES)


def test_a_stopped_fetch_repeats_no_answered_request(spark, tmp_path):
    needed = spark.createDataFrame([(*SOUTH, dt.date(2017, month, 1)) for month in range(1, 7)], NEEDED)
    store = WeatherStore(spark, new_run_folder(spark, "test"))
    requests = weather.short_requests(needed.groupBy("latitude", "longitude").agg({"obs_date": "collect_list"})
                                      .toDF("latitude", "longitude", "days")).coalesce(1).orderBy("start_date")
    with pytest.raises(Exception):
        store.fetch(requests, "plan", Archive(str(tmp_path), stop_at="2017-04-01"), batch_requests=1)
    sent = Archive(str(tmp_path)).requests()
    assert 0 < len(sent) < 6
    store.fetch(requests, "plan", Archive(str(tmp_path)), batch_requests=1)
    assert set(Archive(str(tmp_path)).requests().values()) == {1}
    assert store.days().count() == 6
