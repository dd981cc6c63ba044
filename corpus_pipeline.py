"""Prepare a text corpus for training: reject, deduplicate, decontaminate and pack documents.

Every stage takes (spark, docs, folder), where ``docs`` is what the stage before it kept, and returns a
DataFrame; all but the last return the columns of ``documents``. ``run`` writes each stage's result to
the shared folder and reads it back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import contamination, line_chunks, near_duplicates, packing, quality
from orderlens.sources.tables import read_table
from orderlens.storage import new_run_folder, write_and_read


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules or the trees trained on the labels."""
    return quality.keep_good(docs, quality.train(docs, read_table(spark, folder, "labels")))


def drop_repeated_chunks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove chunks of lines that occur earlier; a document of nothing else goes as a whole."""
    left = line_chunks.remove_repeated_chunks(docs).where(F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    kept = near_duplicates.near_duplicate_groups(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = contamination.contaminated_passages(docs, read_table(spark, folder, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the tokens of all remaining documents in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_chunks),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``; returns the packed pieces."""
    results = new_run_folder(spark, "corpus_pipeline")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_and_read(stage(spark, docs, folder), f"{results}/{number}")
    return docs
