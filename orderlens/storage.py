"""Where jobs keep their own tables, and how they cut lineage.

Jobs write intermediate and published tables below the shared folder that the cluster names in
``spark.checkpoint.dir``; they never fall back to a machine-local folder. A written table both cuts
the lineage (a lost executor recomputes nothing upstream of it) and gives the planner exact file
sizes, so a small dimension read back from it can be broadcast on Spark's own size check.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir`` (or the context's checkpoint folder)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: orderlens writes its tables below that shared folder"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared root; nothing else writes there."""
    return f"{shared_root(spark)}/orderlens/{job}/{uuid.uuid4().hex}"


@contextmanager
def scoped_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings for the duration of a block, then restore the session's own."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# Let adaptive execution keep small partitions when a partitioned write is rebalanced: each task
# then writes its own share of the partition folders instead of one task writing them all. Large
# writes are unaffected, since their partitions are far above this size.
PARTITIONED_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16KB"}


def write_partitioned(df: DataFrame, path: str, columns: tuple[str, ...], *,
                      dynamic: bool = False) -> None:
    """Write ``df`` as parquet partitioned by ``columns``, rebalanced on them first.

    Rebalancing lets adaptive execution split a heavy partition value over several tasks and pack
    light ones together, so neither a hot day nor a scatter of tiny files results. With
    ``dynamic`` only the partition values present in ``df`` are replaced.
    """
    writer = df.hint("rebalance", *columns).write.mode("overwrite")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    with scoped_conf(df.sparkSession, PARTITIONED_WRITE_SETTINGS):
        writer.partitionBy(*columns).parquet(path)


def write_and_read(df: DataFrame, path: str, *, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as parquet at ``path`` (replacing it) and return the table read back.

    It is read with the columns it was written with, so a table without rows has them too.
    """
    if partition_by:
        write_partitioned(df, path, partition_by)
    else:
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checked_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    Call it on a table read back from storage, where counting reads only file footers. Beyond the
    bound the frame is returned unchanged and the planner falls back to a shuffled join.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df
