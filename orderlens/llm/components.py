"""Connected components of a table of links, by joins and group-bys only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.storage import write_and_read


def _largest_to_least(links: DataFrame) -> DataFrame:
    """Join every node's larger neighbours to the least node next to it."""
    both = links.union(links.select("b", "a")).toDF("node", "next")
    least = both.groupBy("node").agg(F.min("next").alias("least"))
    return (both.where("next > node").join(least, "node")
            .select(F.col("next").alias("a"), F.least("node", "least").alias("b")))


def _smallest_to_least(links: DataFrame) -> DataFrame:
    """Join every node, and its smaller neighbours, to the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    rest = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), "least")
    return rest.union(least).toDF("a", "b")


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Every node of ``links`` (a, b) with the smallest node it reaches: doc_id, component_id.

    Links may point either way, repeat, or join a node to itself (such a link is ignored, so a node
    without another link is not returned). Each pass writes its links below ``folder``, so a lost
    executor repeats one pass at most; the number of passes grows with the logarithm of the size of
    the largest component. No node's links are gathered in one task.
    """
    def state(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = write_and_read(current.distinct(), f"{folder}/pass-0")
    before, now, step = None, state(current), 0
    while now != before and now[0]:
        step += 1
        current = write_and_read(_smallest_to_least(_largest_to_least(current).distinct()).distinct(),
                                 f"{folder}/pass-{step}")
        before, now = now, state(current)
    roots = current.select(F.col("b").alias("doc_id")).distinct().withColumn("component_id", F.col("doc_id"))
    return current.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id")).union(roots)
