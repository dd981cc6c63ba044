"""Column functions: text normalization, local-time parsing, zone conversion, grid cells."""

import datetime as dt
import unicodedata
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from orderlens.functions.geo import grid_cell_centre, valid_coordinates
from orderlens.functions.text import normalize_place, normalize_text
from orderlens.functions.time import local_to_utc, parse_local_time


def test_normalize_text_cases(spark):
    rows = [
        (" São Paulo ",), ("BRASÍLIA",), ("Florianópolis",), ("Maceió",), ("\tvila caeté-mirim\xa0",),
        ("d´Água",), (unicodedata.normalize("NFD", "Guaçuí"),), ("Weißbach",), (None,),
        ("  inner  space ",),
    ]
    df = spark.createDataFrame(rows, "raw string").select(
        "raw", normalize_text("raw").alias("n"), normalize_place("raw").alias("p"))
    got = {r.raw: (r.n, r.p) for r in df.collect()}
    assert got[" São Paulo "] == ("sao paulo", "sao paulo")
    assert got["BRASÍLIA"][0] == "brasilia"
    assert got["Florianópolis"][0] == "florianopolis"
    assert got["\tvila caeté-mirim\xa0"][0] == "vila caete-mirim"
    assert got["d´Água"][0] == "d'agua"
    assert got[unicodedata.normalize("NFD", "Guaçuí")][0] == "guacui"
    assert got["Weißbach"][0] == "weissbach"
    assert got[None] == (None, "nan")
    assert got["  inner  space "][0] == "inner  space"


def test_normalize_text_is_idempotent_and_accent_blind(spark, sf001):
    from orderlens.sources.tables import read_table
    cities = read_table(spark, sf001, "shop_customers").select(F.col("customer_city").alias("c"))
    once = cities.select(normalize_text("c").alias("a"))
    twice = once.select("a", normalize_text("a").alias("b"))
    assert twice.where(F.col("a") != F.col("b")).count() == 0
    assert once.where(F.col("a").rlike("[^\\x00-\\x7F]")).count() == 0


def test_parse_local_time(spark):
    texts = ["2017-03-18 14:22:00", "18/03/2017 14:22", "2017-02-30 10:00:00",
             "2017-01-01T10:00:00", "0000-00-00 00:00:00", "", "NaN", None, " 2017-03-18 14:22:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_local_time("t").alias("p")).collect()]
    assert got[0] == dt.datetime(2017, 3, 18, 14, 22)
    assert got[1:] == [None] * (len(texts) - 1)


def _brute_force_utc(local: dt.datetime, tz: str):
    """UTC wall time by trying every offset: None for a gap or an overlap."""
    zone = ZoneInfo(tz)
    hits = set()
    for minutes in range(-16 * 60, 16 * 60 + 1, 15):
        utc = local - dt.timedelta(minutes=minutes)
        back = utc.replace(tzinfo=dt.timezone.utc).astimezone(zone).replace(tzinfo=None)
        if back == local:
            hits.add(utc)
    return hits.pop() if len(hits) == 1 else None


def test_local_to_utc_matches_brute_force(spark):
    start = dt.datetime(2016, 9, 1)
    times = [start + dt.timedelta(minutes=30 * i) for i in range(0, 2 * 24 * 365 * 2 + 2000, 7)]
    times += [dt.datetime(2017, 10, 15, 0, 30), dt.datetime(2018, 2, 17, 23, 30),
              dt.datetime(2017, 7, 1, 21, 30), dt.datetime(2018, 1, 10, 22, 30)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    got = {r.t: r.u for r in df.select("t", local_to_utc("t").alias("u")).collect()}
    for t in times:
        assert got[t] == _brute_force_utc(t, "America/Sao_Paulo"), t
    assert got[dt.datetime(2017, 10, 15, 0, 30)] is None
    assert got[dt.datetime(2018, 2, 17, 23, 30)] is None
    assert got[dt.datetime(2017, 7, 1, 21, 30)] == dt.datetime(2017, 7, 2, 0, 30)
    assert got[dt.datetime(2018, 1, 10, 22, 30)] == dt.datetime(2018, 1, 11, 0, 30)


def test_local_to_utc_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2017, 12, 1, 12, 0),)], "t timestamp_ntz")
    before = df.select(local_to_utc("t")).first()[0]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        after = df.select(local_to_utc("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after == dt.datetime(2017, 12, 1, 14, 0)


def test_coordinates_and_cells(spark):
    rows = [(90.0, 180.0), (90.0001, 0.0), (float("nan"), 0.0), (None, 1.0), (-23.55, -46.63)]
    df = spark.createDataFrame(rows, "lat double, lng double")
    got = df.select(valid_coordinates("lat", "lng").alias("ok"),
                    grid_cell_centre("lat").alias("c")).collect()
    assert [r.ok for r in got] == [True, False, False, False, True]
    assert got[4].c == -23.625


def _python_normalize(text: str) -> str:
    """Brute-force counterpart for Latin text: decompose, drop marks, map the acute sign and the
    no-break space, lower-case, strip outer white space."""
    decomposed = unicodedata.normalize("NFD", text.replace("´", "'").replace("\xa0", " "))
    base = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return base.lower().strip(" \t\n\r\x0b\x0c")


def test_normalize_text_matches_brute_force_on_generated_names(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list("aeiouAEIOUçÇãõâêôáéíóúàÁÉÍÓÚÃÕÂÊÔ´ -'\t") + ["\xa0"])
    samples = []

    @settings(max_examples=300, database=None)
    @given(st.text(alphabet=alphabet, max_size=12),
           st.sampled_from(["NFC", "NFD"]))
    def collect(text, form):
        samples.append(unicodedata.normalize(form, text))

    collect()
    df = spark.createDataFrame([(s,) for s in samples], "raw string")
    got = df.select("raw", normalize_text("raw").alias("n"),
                    normalize_text(normalize_text("raw")).alias("nn")).collect()
    for row in got:
        assert row.n == _python_normalize(row.raw), repr(row.raw)
        assert row.nn == row.n
