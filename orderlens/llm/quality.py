"""Quality rules: document statistics, two fixed rules, and boosted trees trained on labels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm import boosted_trees, spans

# Labelled documents that the trees are fitted on at most, chosen by a hash of doc_id.
TRAINING_DOCUMENTS = 20_000

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Ratios that the trees see, and how the verdict may depend on each: -1 where more of it must never
# raise a document's quality.
FEATURES = {
    "symbols_per_word": -1,
    "repeated_share": -1,
    "duplicate_line_share": -1,
    "capital_share": 0,
    "mark_share": 0,
    "digit_share": 0,
    "characters_per_word": 0,
    "distinct_share": 0,
    "words_per_line": 0,
    "log_words": 0,
}

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS = np.array([chr(b).isupper() and b < 128 for b in range(256)])
_LETTERS = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_DIGITS = np.array([0x30 <= b < 0x3A for b in range(256)])
_MARKS = np.array([0x21 <= b < 0x7F and not chr(b).isalnum() for b in range(256)])
_CHARACTERS = ~spans.WHITE_SPACE & ~np.array([0x80 <= b < 0xC0 for b in range(256)])


def _repeats(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once in its row."""
    keys = spans.mix(values + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(values), dtype=bool)
    found[order[1:]] = same
    found[order[:-1]] |= same
    return found


def run_statistics(run: spans.Run) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The counts of each row, and the matrix of its ``FEATURES``."""
    words, lines = spans.words(run), spans.lines(run)
    hashes = words.hashes()
    n_words = words.counts

    windows, at = spans.shingles(words, hashes, REPEAT_WINDOW)
    at = at[_repeats(windows, words.rows[at])]
    repeated = np.zeros(len(hashes), dtype=bool)
    for k in range(REPEAT_WINDOW):
        repeated[at + k] = True

    filled = np.unique(np.searchsorted(lines.starts, words.starts, side="right") - 1)
    keys = spans.mix(lines.hashes()[filled] + lines.rows[filled].astype(np.uint64)
                     * np.uint64(0x9E3779B97F4A7C15))
    first = np.unique(keys, return_index=True)[1]
    later = np.ones(len(filled), dtype=bool)
    later[first] = False

    counts = {
        "n_words": n_words,
        "word_chars": run.count(_CHARACTERS),
        "n_symbols": run.count(_SYMBOLS),
        "n_dup_lines": np.bincount(lines.rows[filled][later], minlength=run.rows),
        "n_repeat_words": np.bincount(words.rows[repeated], minlength=run.rows),
    }
    distinct = np.unique(hashes + words.rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15),
                         return_index=True)[1]
    some = np.maximum(n_words, 1)
    n_lines = np.maximum(np.bincount(lines.rows[filled], minlength=run.rows), 1)
    letters = np.maximum(run.count(_LETTERS), 1)
    characters = np.maximum(counts["word_chars"], 1)
    features = np.stack([
        counts["n_symbols"] / some,
        counts["n_repeat_words"] / some,
        counts["n_dup_lines"] / n_lines,
        run.count(_CAPITALS) / letters,
        run.count(_MARKS) / characters,
        run.count(_DIGITS) / characters,
        counts["word_chars"] / some,
        np.bincount(words.rows[distinct], minlength=run.rows) / some,
        n_words / n_lines,
        np.log1p(n_words),
    ], axis=1)
    return counts, features


def _verdicts(counts: dict[str, np.ndarray], features: np.ndarray,
              trees: boosted_trees.Trees) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether the fixed rules fail, the trees' log-odds, and whether the document is kept."""
    failed = ((counts["n_words"] < LEAST_WORDS)
              | (100 * counts["n_repeat_words"] > MOST_REPEATED_PERCENT * counts["n_words"]))
    odds = trees.log_odds(features)
    return failed, odds, ~failed & (odds >= 0)


def train(documents: DataFrame, labels: DataFrame, *,
          most_documents: int = TRAINING_DOCUMENTS) -> boosted_trees.Trees:
    """Fit trees to the ``quality`` labels (0 or 1) of at most ``most_documents`` documents.

    The documents are those whose ids hash lowest, so a rerun trains the same trees. Labels that are
    null or belong to no document are ignored; without any, every document scores the same.
    """
    order = F.xxhash64("doc_id")
    chosen = (labels.where("quality in (0, 1) and doc_id is not null")
              .select(F.col("doc_id").cast("long").alias("doc_id"), "quality").dropDuplicates(["doc_id"])
              .orderBy(order, "doc_id").limit(most_documents))
    names = list(FEATURES)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in spans.runs(batch["text"]):
                features = run_statistics(run)[1]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(run.first, run.rows),
                     batch["quality"].slice(run.first, run.rows), *map(pa.array, features.T)],
                    names=["doc_id", "quality", *names])

    # ``chosen`` is bounded by ``most_documents``, so it may be sent to every task.
    rows = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .join(F.broadcast(chosen), "doc_id").select("doc_id", F.col("quality").cast("double"), "text")
            .mapInArrow(measure, ", ".join(["doc_id long", "quality double",
                                            *(f"{x} double" for x in names)]))
            .toPandas().sort_values("doc_id", kind="stable"))
    if rows.empty:
        inner = np.zeros((0, 1))
        return boosted_trees.Trees(0.0, inner.astype(np.int64), inner, np.zeros((0, 2)))
    return boosted_trees.fit(rows[names].to_numpy(), rows["quality"].to_numpy(),
                             np.array(list(FEATURES.values())))


def assess(documents: DataFrame, trees: boosted_trees.Trees) -> DataFrame:
    """Measure every whole text and decide whether to keep it.

    Returns doc_id, n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines with a
    word that equal an earlier line), n_repeat_words (words in three-word windows that occur again in
    the text), base_failed (fewer than 50 words, or more than half of them repeated), score (the
    trees' probability of good quality) and kept (score of at least one half, and not base_failed). A
    null text has no words, so it fails. Other columns are ignored.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in spans.runs(batch["text"]):
                counts, features = run_statistics(run)
                failed, odds, kept = _verdicts(counts, features, trees)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(run.first, run.rows),
                     *(pa.array(counts[name].astype(np.int64)) for name in COUNTS),
                     pa.array(failed), pa.array(1 / (1 + np.exp(-odds))), pa.array(kept)],
                    names=["doc_id", *COUNTS, "base_failed", "score", "kept"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        measure, ", ".join(["doc_id long", *(f"{name} long" for name in COUNTS),
                            "base_failed boolean", "score double", "kept boolean"]))


def keep_good(documents: DataFrame, trees: boosted_trees.Trees) -> DataFrame:
    """The documents that ``assess`` keeps, with all their columns; nothing is shuffled."""
    text = documents.columns.index("text")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [_verdicts(*run_statistics(run), trees)[2] for run in spans.runs(batch.column(text))]
            yield batch.filter(pa.array(np.concatenate(kept))) if kept else batch

    return documents.mapInArrow(choose, documents.schema)
