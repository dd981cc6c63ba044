"""Corpus jobs: each applies one operator to the whole tables of an export folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import (
    contamination, language_model, licenses, line_chunks, near_duplicates, ordered_packing, packing,
    quality, ranked_search, repeated_passages,
    token_alignment, token_lengths, token_table,
)
from orderlens.sources.tables import read_table
from orderlens.storage import new_run_folder


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How predictable each document is from all others, by a three-word backoff model."""
    return language_model.language_model_scores(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of each document, by rules and by trees trained on the labels."""
    documents = read_table(spark, folder, "documents")
    return quality.assess(documents, quality.train(documents, read_table(spark, folder, "labels")))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates and whether it stands for the group."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"))


def token_table_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as a token table, read it back and return positions and checksums."""
    target = new_run_folder(spark, "token_table")
    token_table.write_tokens(read_table(spark, folder, "documents"), target)
    return token_table.token_checksums(token_table.read_tokens(spark, target))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents."""
    return licenses.license_notices(read_table(spark, folder, "documents"))


def without_repeated_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the chunks of lines that occur earlier in the corpus."""
    return line_chunks.remove_repeated_chunks(read_table(spark, folder, "documents"))


def repeated_passages_of(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents share, exactly or nearly."""
    return repeated_passages.repeated_passages(read_table(spark, folder, "documents"))


def contaminated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that occur in documents."""
    return contamination.contaminated_passages(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 1,024 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def token_length_report(spark: SparkSession, folder: str) -> DataFrame:
    """What each context limit keeps of the corpus."""
    return token_lengths.token_length_report(read_table(spark, folder, "documents"))


def ordered_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4,096 tokens, in stored order."""
    return ordered_packing.pack_in_order(read_table(spark, folder, "documents"))


def best_documents_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.best_documents(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def token_alignment_per_document(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a sentence-piece tokenizer cut each document, and their usual links."""
    return token_alignment.token_alignment(read_table(spark, folder, "documents"))
