"""Exact histogram of encoded document lengths, with sums that answer every context limit."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm import spans
from orderlens.llm.tokens import default_tokenizer, encoder
from orderlens.storage import new_run_folder, write_and_read

# Lengths per block when sums are taken in two steps, within blocks and over blocks.
BLOCK = 4096


def length_histogram(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """n_tokens and documents: how many texts have each encoded length (a null text has length 0).

    Lengths are counted inside each task first, so what is shuffled does not grow with the texts.
    """
    path = tokenizer or default_tokenizer()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [np.diff(encoder(path).encode(run)[1]) for run in spans.runs(batch["text"])]
            values, counts = np.unique(np.concatenate([[], *lengths]).astype(np.int64),
                                       return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts)],
                                             names=["n_tokens", "documents"])

    return (documents.select("text").mapInArrow(count, "n_tokens long, documents long")
            .groupBy("n_tokens").agg(F.sum("documents").alias("documents")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """For every length that occurs, what a context limit of that length keeps.

    Returns n_tokens, documents (of that length), longer_documents, longer_tokens (their tokens),
    total_tokens (of all documents), truncated_tokens (all tokens after cutting each document to
    n_tokens) and share_within (documents no longer than n_tokens). Lengths between two rows keep
    the lower row's ``longer_`` sums. An empty histogram gives no rows.
    """
    blocked = histogram.withColumn("block", F.floor(F.col("n_tokens") / BLOCK))
    longer = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = (blocked.groupBy("block").agg(
        F.sum("documents").alias("block_documents"),
        F.sum(F.col("documents") * F.col("n_tokens")).alias("block_tokens"))
        .select("block",
                F.coalesce(F.sum("block_documents").over(longer), F.lit(0)).alias("after_documents"),
                F.coalesce(F.sum("block_tokens").over(longer), F.lit(0)).alias("after_tokens"),
                F.sum("block_documents").over(everything).alias("all_documents"),
                F.sum("block_tokens").over(everything).alias("total_tokens")))
    within = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(
        Window.unboundedPreceding, -1)
    sums = blocked.select(
        "block", "n_tokens", "documents",
        F.coalesce(F.sum("documents").over(within), F.lit(0)).alias("near_documents"),
        F.coalesce(F.sum(F.col("documents") * F.col("n_tokens")).over(within), F.lit(0))
        .alias("near_tokens"))
    return (sums.join(blocks, "block")
            .withColumn("longer_documents", F.col("near_documents") + F.col("after_documents"))
            .withColumn("longer_tokens", F.col("near_tokens") + F.col("after_tokens"))
            .select("n_tokens", "documents", "longer_documents", "longer_tokens", "total_tokens",
                    (F.col("total_tokens") - F.col("longer_tokens")
                     + F.col("longer_documents") * F.col("n_tokens")).alias("truncated_tokens"),
                    (1 - F.col("longer_documents") / F.col("all_documents")).alias("share_within")))


def token_length_report(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``context_limits`` over the encoded lengths of ``documents``; other columns are ignored."""
    folder = new_run_folder(documents.sparkSession, "token_lengths")
    return context_limits(write_and_read(length_histogram(documents, tokenizer), folder))
