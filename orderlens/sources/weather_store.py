"""Fetched weather, kept between runs and read by the enrichment beside the cached responses.

A fetch sends its requests in small batches, and each batch's answers, failures included, are committed
before the next one starts. A fetch that stops can be called again with its name: it goes on with the
first batch that is not committed. A new plan leaves out every day that the store holds, so an answered
day is never requested again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import weather
from orderlens.settings import FETCH_RETRY_WAIT_SECONDS
from orderlens.sources.weather_service import FETCHED, Transport, fetch_weather
from orderlens.streaming.tables import overwrite_batch, path_exists, run_until_caught_up

# Requests that one batch sends; what a stop can lose.
BATCH_REQUESTS = 200


class WeatherStore:
    """The answers below ``path``, one folder per fetch and batch."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def responses(self) -> DataFrame:
        """Every request sent so far with its answer or error, and its ``fetch`` and ``batch_id``."""
        rows = self.spark.createDataFrame([], FETCHED).select(
            "*", F.current_timestamp().alias("fetched_at"), F.lit("").alias("fetch"),
            F.lit(0).cast("long").alias("batch_id"))
        folder = f"{self.path}/answers"
        return self.spark.read.schema(rows.schema).parquet(folder) if path_exists(self.spark, folder) else rows

    def days(self, fetch: str | None = None) -> DataFrame:
        """The weather of each answered cell and day, null measures included; the first answer stays.

        With ``fetch`` only that fetch's answers count.
        """
        rows = self.responses() if fetch is None else self.responses().where(F.col("fetch") == fetch)
        return weather.oldest_per_cell_day(weather.unpack_responses(
            rows.withColumn("request_id", F.concat_ws("/", "fetch", "batch_id", "start_date"))))

    def fetch(self, requests: DataFrame, name: str, transport: Transport | None = None, *,
              batch_requests: int = BATCH_REQUESTS) -> None:
        """Send ``requests`` (latitude, longitude, start_date, end_date) and store the answers.

        Without a ``transport`` each request is answered from its ``recorded`` column. ``name`` is new for
        a new plan; a name that was used before goes on with that plan, and ``requests`` are ignored.
        """
        plan = f"{self.path}/plans/{name}"
        if not path_exists(self.spark, f"{plan}/_SUCCESS"):
            requests.write.mode("overwrite").option("maxRecordsPerFile", batch_requests).parquet(plan)
        stored = self.spark.read.parquet(plan)

        def send(batch: DataFrame, batch_id: int) -> None:
            fetched = fetch_weather(batch, transport=transport,
                                    wait=0.0 if transport is None else FETCH_RETRY_WAIT_SECONDS)
            overwrite_batch(fetched.withColumn("fetched_at", F.current_timestamp()),
                            f"{self.path}/answers/fetch={name}", batch_id)

        stream = self.spark.readStream.schema(stored.schema).option("maxFilesPerTrigger", 1).parquet(plan)
        run_until_caught_up(stream.writeStream.foreachBatch(send), f"{self.path}/checkpoints/{name}")
