"""Token ids as a Parquet table that allows selective reads.

Documents lie in ascending order of doc_id over all files. Ids are a list column with dictionary
pages; row groups and pages are kept small, and Spark's writer adds page indexes, so a reader that
asks for a range of documents, or only for lengths and positions, reads little else.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm import spans
from orderlens.llm.tokens import END_ID, default_tokenizer, encoder, with_end

LAYOUT = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "true",
    "parquet.writer.version": "v2",
    "compression": "zstd",
}


def write_tokens(documents: DataFrame, folder: str, tokenizer: str | None = None, *,
                 end_id: int = END_ID) -> None:
    """Encode every text, append ``end_id`` to each, and write the table to the new ``folder``.

    Columns: part (file group, ascending with doc_id), doc_id, part_start (ids before the document
    in its part), n_tokens, token_ids. A null text is empty, so it has the end id alone.
    """
    path = tokenizer or default_tokenizer()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for run in spans.runs(batch["text"]):
                ids, bounds = with_end(*encoder(path).encode(run), end_id)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(run.rows, part, dtype=np.int32)),
                    batch["doc_id"].slice(run.first, run.rows),
                    pa.array(before + bounds[:-1]), pa.array(np.diff(bounds)),
                    pa.ListArray.from_arrays(bounds.astype(np.int32), ids),
                ], names=["part", "doc_id", "part_start", "n_tokens", "token_ids"])
                before += int(bounds[-1])

    ordered = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(
        encode, "part int, doc_id long, part_start long, n_tokens long, token_ids array<int>"
    ).write.options(**LAYOUT).parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and token_ids of a written table.

    Where each part starts comes from one sum per part over the narrow n_tokens column.
    """
    table = spark.read.parquet(folder)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (table.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
             .select("part", F.coalesce(F.sum("part_tokens").over(earlier), F.lit(0)).alias("base")))
    return table.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("base") + F.col("part_start")).alias("start"), "n_tokens", "token_ids")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32: the CRC-32 of the ids as little-endian 32-bit words."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["token_ids"]
            ids, bounds = lists.values.to_numpy(), lists.offsets.to_numpy()
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["start"], pa.array(np.diff(bounds).astype(np.int64)),
                pa.array(checksums(ids, bounds)),
            ], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "token_ids").mapInArrow(
        check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def checksums(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """CRC-32 of each slice of ``ids``, as little-endian unsigned 32-bit integers."""
    data = memoryview(np.ascontiguousarray(ids, dtype="<u4")).cast("B")
    edges = (4 * bounds).tolist()
    return np.fromiter((zlib.crc32(data[a:b]) for a, b in zip(edges[:-1], edges[1:])),
                       dtype=np.int64, count=len(edges) - 1)
