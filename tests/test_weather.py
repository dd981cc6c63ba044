"""Weather responses: usability, unpacking and newest-wins, on bodies made up for the test."""

import datetime as dt
import json

from orderlens import schemas
from orderlens.operators import weather

T0 = dt.datetime(2017, 5, 1, tzinfo=dt.timezone.utc)


def _body(days, temps, rains):
    return json.dumps({"latitude": 1.0, "daily": {"time": days, "temperature_2m_mean": temps,
                                                  "precipitation_sum": rains}})


def _resp(rid, body, status=200, fetched=T0, lat=-23.625, lng=-46.625):
    return (rid, lat, lng, dt.date(2017, 4, 1), dt.date(2017, 6, 30), "America/Sao_Paulo",
            fetched, 1, status, body)


def test_usable_responses_and_newest_wins(spark):
    later = T0 + dt.timedelta(days=30)
    rows = [
        _resp("a", _body(["2017-04-01", "2017-04-02"], [20.0, None], [1.5, 0.0])),
        _resp("b", _body(["2017-04-02"], [21.0], [2.0]), fetched=later),
        _resp("c", '{"daily": {"time": ["2017-04-03"]', ),            # truncated JSON
        _resp("d", json.dumps({"hourly": {}})),                     # no daily
        _resp("e", _body(["2017-04-04", "2017-04-05"], [1.0], [1.0, 2.0])),  # short array
        _resp("f", None, status=503),                                # failure
        _resp("g", _body(["2017-04-06"], [9.0], [9.0]), status=429),  # error status
    ]
    responses = spark.createDataFrame(rows, schemas.WEATHER_RESPONSES)
    unpacked = weather.unpack_responses(responses).collect()
    assert sorted((r.request_id, str(r.obs_date)) for r in unpacked) == [
        ("a", "2017-04-01"), ("a", "2017-04-02"), ("b", "2017-04-02")]
    table = {(r.obs_date): r for r in weather.weather_daily_table(responses).collect()}
    assert table[dt.date(2017, 4, 2)].request_id == "b"
    assert table[dt.date(2017, 4, 2)].mean_temp == 21.0
    assert table[dt.date(2017, 4, 1)].precipitation == 1.5
    audit = weather.response_audit(responses).first()
    assert (audit.requests, audit.failed, audit.unusable, audit.usable) == (7, 2, 3, 2)


def test_request_plan_skips_invalid_cells(spark):
    needs = spark.createDataFrame(
        [(-23.625, -46.625, dt.date(2017, 1, 2)), (-23.625, -46.625, dt.date(2017, 1, 1)),
         (-23.625, -46.625, dt.date(2017, 1, 2)), (90.125, 0.125, dt.date(2017, 1, 1))],
        "cell_latitude double, cell_longitude double, delivery_date date")
    plan = weather.request_plan(needs).collect()
    assert len(plan) == 1
    assert plan[0].dates == [dt.date(2017, 1, 1), dt.date(2017, 1, 2)] and plan[0].n_rows == 3
