"""Weather responses to a cell-day table, request planning, lookups and audits.

Responses are cached JSON bodies of a daily weather-archive service, keyed by the requested grid
cell. ``from_json`` parses them on the JVM; a response is usable when it succeeded and carries
three parallel daily arrays of equal length. Usable responses unpack to one row per day with
``inline(arrays_zip(...))``; when several responses cover the same cell and day, the newest wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.geo import grid_cell_centre, valid_coordinates

# Days between two needed days of a cell that one request still spans.
MAX_REQUEST_GAP = 7

# Shape of the part of a response body that the job reads.
DAILY_BODY = ("struct<daily: struct<time: array<string>, temperature_2m_mean: array<double>, "
              "precipitation_sum: array<double>>>")


def spread(responses: DataFrame) -> DataFrame:
    """Spread responses over all cores before parsing when the scan yields fewer partitions.

    Parsing a body costs far more than moving it, and a small cache is often a single file (one
    scan task); a round-robin repartition lets every core parse. Larger caches already arrive in
    many splits and are left alone, as are streams.
    """
    if responses.isStreaming:
        return responses
    cores = responses.sparkSession.sparkContext.defaultParallelism
    if responses.rdd.getNumPartitions() < cores:
        return responses.repartition(cores)
    return responses


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``daily`` (parsed arrays or null) and ``usable`` (status 200 with equal-length arrays)."""
    daily = F.from_json(F.col("body"), DAILY_BODY)["daily"]
    parsed = spread(responses).withColumn("daily", daily)
    t = F.col("daily.time")
    m = F.col("daily.temperature_2m_mean")
    p = F.col("daily.precipitation_sum")
    usable = (
        (F.col("http_status") == 200) & F.col("daily").isNotNull()
        & t.isNotNull() & m.isNotNull() & p.isNotNull()
        & (F.size(t) == F.size(m)) & (F.size(t) == F.size(p))
    )
    return parsed.withColumn("usable", F.coalesce(usable, F.lit(False)))


def unpack_responses(responses: DataFrame) -> DataFrame:
    """One row per day of each usable response, measures at the same array position."""
    return unpack_parsed(parse_responses(responses))


def _number(c: Column) -> Column:
    """A measure with NaN (which the JSON reader accepts) turned into null."""
    return F.nanvl(c, F.lit(None).cast("double"))


def unpack_parsed(parsed: DataFrame) -> DataFrame:
    """``unpack_responses`` for responses already passed through ``parse_responses``."""
    parsed = parsed.where(F.col("usable"))
    zipped = F.arrays_zip(
        F.col("daily.time").alias("day"),
        F.col("daily.temperature_2m_mean").alias("mean_temp"),
        F.col("daily.precipitation_sum").alias("precipitation"),
    )
    return (
        parsed.select("request_id", "latitude", "longitude", "fetched_at",
                      F.explode(zipped).alias("_d"))
        .select("request_id", "latitude", "longitude", "fetched_at",
                F.col("_d.day").try_cast("date").alias("obs_date"),
                _number(F.col("_d.mean_temp")).alias("mean_temp"),
                _number(F.col("_d.precipitation")).alias("precipitation"))
    )


def newest_per_cell_day(days: DataFrame) -> DataFrame:
    """Keep, per (latitude, longitude, obs_date), the row of the newest response.

    Newest means the latest ``fetched_at``, ties to the largest ``request_id``. The choice is an
    aggregate over a struct ordered by those two fields, so repeats combine map-side.
    """
    best = F.max(F.struct("fetched_at", "request_id", "mean_temp", "precipitation"))
    return (
        days.groupBy("latitude", "longitude", "obs_date")
        .agg(best.alias("_b"))
        .select("latitude", "longitude", "obs_date",
                F.col("_b.mean_temp").alias("mean_temp"),
                F.col("_b.precipitation").alias("precipitation"),
                F.col("_b.request_id").alias("request_id"))
    )


def oldest_per_cell_day(days: DataFrame) -> DataFrame:
    """Like ``newest_per_cell_day``, but the first response to a cell and day keeps its value."""
    first = F.min(F.struct("fetched_at", "request_id", "mean_temp", "precipitation")).alias("_b")
    return days.groupBy("latitude", "longitude", "obs_date").agg(first).select(
        "latitude", "longitude", "obs_date", "_b.mean_temp", "_b.precipitation", "_b.request_id")


def fill_from_fetched(table: DataFrame, fetched: DataFrame) -> DataFrame:
    """The cell-day ``table`` plus the ``fetched`` days that it lacks; its own values stay, also nulls."""
    keys = ["latitude", "longitude", "obs_date"]
    return table.unionByName(fetched.join(table.select(*keys), keys, "left_anti"))


def weather_daily_table(responses: DataFrame) -> DataFrame:
    """Cell-day weather from cached responses, newest response winning; null measures kept."""
    return newest_per_cell_day(unpack_responses(responses))


def response_audit(responses: DataFrame) -> DataFrame:
    """Per cell and requested period: attempts, failures, unusable and usable responses."""
    parsed = parse_responses(responses)
    failed = F.col("http_status") != 200
    return (
        parsed.groupBy("latitude", "longitude", "start_date")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(failed).alias("failed"),
            F.count_if(~failed & ~F.col("usable")).alias("unusable"),
            F.count_if(F.col("usable")).alias("usable"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .withColumn("covered", F.col("usable") > 0)
    )


def responses_without_rows(responses: DataFrame) -> Column:
    """Aggregate: responses that unpack to no rows (unusable, or usable with empty arrays)."""
    return F.count_if(~F.col("usable") | (F.size(F.col("daily.time")) == 0))


def with_delivery_cell(df: DataFrame, lat: str = "delivery_location_latitude",
                       lng: str = "delivery_location_longitude") -> DataFrame:
    """Add the weather grid cell (cell_latitude, cell_longitude) of the delivery point."""
    return df.withColumns({
        "cell_latitude": grid_cell_centre(lat),
        "cell_longitude": grid_cell_centre(lng),
    })


def request_plan(needs: DataFrame, day_col: str = "delivery_date") -> DataFrame:
    """One request per valid cell: sorted distinct days needed, their span, and rows needing it.

    ``needs`` has cell_latitude, cell_longitude and the day column, one row per fact row. The days
    of a cell are at most the days of the calendar, so the collected array stays bounded.
    """
    per_day = (
        needs.where(valid_coordinates("cell_latitude", "cell_longitude"))
        .groupBy("cell_latitude", "cell_longitude", day_col)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_day.groupBy(F.col("cell_latitude").alias("latitude"),
                        F.col("cell_longitude").alias("longitude"))
        .agg(
            F.min(day_col).alias("start_date"),
            F.max(day_col).alias("end_date"),
            F.sort_array(F.collect_list(day_col)).alias("dates"),
            F.sum("_n").alias("n_rows"),
        )
    )


def missing_cell_days(needed: DataFrame, held: DataFrame) -> DataFrame:
    """Cells with needed days that the cache lacks: (latitude, longitude, start, end, days).

    ``needed`` and ``held`` both have (latitude, longitude, obs_date); the anti-join keeps only the
    keys that a fetch still has to get.
    """
    keys = ["latitude", "longitude", "obs_date"]
    missing = needed.select(*keys).distinct().join(held.select(*keys), keys, "left_anti")
    return (
        missing.groupBy("latitude", "longitude")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            F.sort_array(F.collect_list("obs_date")).alias("days"),
        )
    )


def short_requests(missing: DataFrame, max_gap: int = MAX_REQUEST_GAP) -> DataFrame:
    """Requests (latitude, longitude, start_date, end_date) that cover ``missing`` cells and their days.

    ``missing`` is the result of ``missing_cell_days``. A cell's days share a request while no more than
    ``max_gap`` days lie between neighbours, within one calendar quarter, so days far apart do not
    make the service answer the months between them.
    """
    cell = ["latitude", "longitude"]
    in_order = Window.partitionBy(*cell).orderBy("obs_date")
    days = missing.select(*cell, F.explode("days").alias("obs_date"))
    gap = F.date_diff("obs_date", F.lag("obs_date").over(in_order)) > max_gap
    return (days.withColumn("_new", gap.cast("int"))
            .withColumn("_span", F.coalesce(F.sum("_new").over(in_order), F.lit(0)))
            .groupBy(*cell, "_span", F.trunc("obs_date", "quarter").alias("_quarter"))
            .agg(F.min("obs_date").alias("start_date"), F.max("obs_date").alias("end_date"))
            .select(*cell, "start_date", "end_date"))


def answer_from_archive(requests: DataFrame, archive: DataFrame) -> DataFrame:
    """``requests`` with ``recorded``: what a service that holds ``archive`` answers to each.

    ``archive`` has one row per cell and day (latitude, longitude, obs_date and the two measures); rows of
    the same cell and day count once. Days that it lacks are missing from the answer, and a request
    without any day is not answered.
    """
    keys = ["latitude", "longitude", "obs_date"]
    measures = ["temperature_2m_mean", "precipitation_sum"]
    held = archive.groupBy(*keys).agg(F.max(F.struct(*measures)).alias("_m")).select(*keys, "_m.*")
    request = ["latitude", "longitude", "start_date", "end_date"]
    days = requests.select(*request, F.explode(F.sequence("start_date", "end_date")).alias("obs_date"))
    found = F.sort_array(F.collect_list(F.struct("obs_date", *measures)))
    arrays = F.struct(F.col("_d.obs_date").alias("time"), *[F.col(f"_d.{m}").alias(m) for m in measures])
    body = F.to_json(F.struct(arrays.alias("daily")))
    answers = days.join(held, keys).groupBy(*request).agg(found.alias("_d")).select(
        *request, F.array(F.struct(F.lit(200).alias("http_status"), body.alias("body"))).alias("recorded"))
    return requests.join(answers, request, "left")


def coverage_gaps(needs: DataFrame, table: DataFrame, audit: DataFrame,
                  day_col: str = "delivery_date") -> DataFrame:
    """Per needed cell and calendar quarter: how much of the needed weather is missing, and what
    the cache's requests for that quarter did.

    ``needs`` has one row per fact (cell_latitude, cell_longitude, day); ``table`` is the cell-day
    weather table; ``audit`` is ``response_audit`` of the cached responses. A needed day is covered
    when the table has both measures for it. Needs are first reduced to cell-days (a map-side
    combined aggregate), so a hot cell adds no skew.
    """
    per_day = needs.groupBy(F.col("cell_latitude").alias("latitude"),
                            F.col("cell_longitude").alias("longitude"),
                            F.col(day_col).alias("obs_date")).agg(F.count(F.lit(1)).alias("_n"))
    have = table.where(F.col("mean_temp").isNotNull() & F.col("precipitation").isNotNull()) \
        .select("latitude", "longitude", "obs_date", F.lit(True).alias("_covered"))
    days = per_day.join(have, ["latitude", "longitude", "obs_date"], "left") \
        .withColumn("_covered", F.coalesce(F.col("_covered"), F.lit(False)))
    gaps = (
        days.groupBy("latitude", "longitude",
                     F.trunc("obs_date", "quarter").alias("quarter_start"))
        .agg(
            F.count(F.lit(1)).alias("needed_days"),
            F.count_if(F.col("_covered")).alias("covered_days"),
            F.sum("_n").alias("rows"),
            F.sum(F.when(~F.col("_covered"), F.col("_n")).otherwise(0)).alias("rows_without_weather"),
        )
        .withColumn("missing_days", F.col("needed_days") - F.col("covered_days"))
    )
    requests = audit.select("latitude", "longitude", F.col("start_date").alias("quarter_start"),
                            "requests", "failed", "usable")
    return gaps.join(requests, ["latitude", "longitude", "quarter_start"], "left").select(
        "latitude", "longitude", "quarter_start", "needed_days", "covered_days", "missing_days",
        "rows", "rows_without_weather",
        F.coalesce("requests", F.lit(0)).alias("requests"),
        F.coalesce("failed", F.lit(0)).alias("failed_requests"),
        F.coalesce("usable", F.lit(0)).alias("usable_responses"),
    )
