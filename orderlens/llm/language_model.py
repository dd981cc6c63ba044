"""Stupid-backoff scores of all documents under counts of one, two and three words from all others.

Neighbouring documents form sections. A section counts its own words, pairs and triples, and sends each
different one once, as a hash with its count, to the bucket that its hash falls in. The bucket adds up the
counts of all sections and returns the sums in the order in which they were asked for. Joined to its sums, a
section scores its documents. However frequent an n-gram is, a section sends it once, so no bucket gets more
than its share, and what is sent grows with the text alone.

Between tasks, numbers travel as compressed planes of their bytes: the high bytes of counts and of the
steps between sorted hashes are nearly all zero.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm import spans

BACKOFF = 0.4

# A section is closed once it has this many windows: one for each word and one for each text.
FREQUENT = 1_200_000

# Words of the corpus per bucket, and the least number of buckets.
BUCKET_WINDOWS = 1_000_000
BUCKETS = 64

# A word takes about this many bytes of text, with the space after it. Only the number of buckets depends on it.
_BYTES_PER_WORD = 6

# N-grams are told apart by hashes of this many bits. The first two stand for all words and for all texts with words.
_KEY_BITS = 54
_ALL_WORDS, _START = np.uint64(0), np.uint64(1)


def _pair(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    return spans.mix(one * np.uint64(0x9E3779B97F4A7C15) + two)


def _key(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - _KEY_BITS)


def _pack(numbers: np.ndarray) -> list[bytes]:
    """Compressed planes of the numbers' bytes, lowest first, up to the highest byte in use."""
    planes = numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T
    used = (int(numbers.max(initial=0)).bit_length() + 7) // 8
    return [pa.compress(plane.tobytes(), codec="zstd", asbytes=True) for plane in planes[:used]]


def _unpack(planes: list[bytes], size: int) -> np.ndarray:
    numbers = np.zeros((size, 8), dtype=np.uint8)
    for k, plane in enumerate(planes):
        numbers[:, k] = np.frombuffer(pa.decompress(plane, size, codec="zstd"), dtype=np.uint8)
    return numbers.view(np.uint64).ravel()


_SECTIONS = pa.schema([
    ("section", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
    ("n_distinct", pa.int64()), ("distinct", pa.list_(pa.binary())), ("words", pa.list_(pa.binary()))])
_SECTION_COLUMNS = ("section long, doc_ids array<long>, sizes array<long>, n_distinct long, "
                    "distinct array<binary>, words array<binary>")


def _sections(least: int) -> Callable:
    """A task that gathers documents into sections of ``least`` windows: numbers of words, and all words in order.

    Words are numbers into the section's list of distinct word hashes, the most frequent first.
    """
    def section(ids: list[pa.Array], sizes: list[np.ndarray], hashes: list[np.ndarray], turn: int) -> pa.RecordBatch:
        values, which, n = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        order = np.argsort(-n)
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        row = ((TaskContext.get().partitionId() << 32) + turn, pa.concat_arrays(ids).to_pylist(),
               np.concatenate(sizes), len(values), _pack(values[order]), _pack(rank[which]))
        return pa.RecordBatch.from_arrays(
            [pa.array([value], field.type) for value, field in zip(row, _SECTIONS)], schema=_SECTIONS)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, hashes, turn = [], [], [], 0
        for batch in batches:
            for run in spans.runs(batch["text"], min(spans.RUN_BYTES, least)):
                words = spans.words(run)
                ids.append(batch["doc_id"].slice(run.first, run.rows))
                sizes.append(words.counts)
                hashes.append(_key(words.hashes(lower=True)))
                if sum(map(len, hashes + sizes)) >= least:
                    yield section(ids, sizes, hashes, turn)
                    ids, sizes, hashes, turn = [], [], [], turn + 1
        if ids:
            yield section(ids, sizes, hashes, turn)

    return gather


def _read_section(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """The number of words of each document, and the keys of all words, then pairs, then triples that end in them.

    Two start marks precede each text.
    """
    sizes = np.array(row["sizes"], dtype=np.int64)
    words = _unpack(row["distinct"], row["n_distinct"])[_unpack(row["words"], sizes.sum()).astype(np.int64)]
    firsts = (np.cumsum(sizes) - sizes)[sizes > 0]
    marks = np.full(len(firsts), _START)
    before = np.roll(words, 1)
    before[firsts] = marks
    pairs = _pair(before, words)
    pairs_before = np.roll(pairs, 1)
    pairs_before[firsts] = _pair(marks, marks)
    return sizes, np.concatenate([words, _key(pairs), _key(_pair(pairs_before, words))])


_ASKED = pa.schema([("bucket", pa.int64()), ("section", pa.int64()), ("size", pa.int64()),
                    ("steps", pa.list_(pa.binary())), ("counts", pa.list_(pa.binary()))])
_ASKED_COLUMNS = "bucket long, section long, size long, steps array<binary>, counts array<binary>"


def _ask(buckets: int) -> Callable:
    """A task that sends the distinct n-grams of each section, with their counts, to their buckets."""
    bounds = np.arange(buckets + 1, dtype=np.uint64) * np.uint64(-(-(1 << _KEY_BITS) // buckets))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                sizes, keys = _read_section(row)
                keys, n = np.unique(keys, return_counts=True)
                keys = np.concatenate([[_ALL_WORDS, _START], keys])
                n = np.concatenate([[sizes.sum(), np.count_nonzero(sizes)], n])
                edges = np.searchsorted(keys, bounds)
                out = []
                for b in np.flatnonzero(np.diff(edges)).tolist():
                    own = slice(edges[b], edges[b + 1])
                    out.append((b, row["section"], edges[b + 1] - edges[b],
                                _pack(np.diff(keys[own], prepend=bounds[b])), _pack(n[own])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, field.type) for column, field in zip(zip(*out), _ASKED)], schema=_ASKED)

    return ask


_SUMS = pa.schema([("section", pa.int64()), ("bucket", pa.int64()), ("size", pa.int64()),
                   ("sums", pa.list_(pa.binary()))])
_SUM_COLUMNS = "section long, bucket long, size long, sums array<binary>"


def _add_up(asked: pa.Table) -> pa.Table:
    """The count of each n-gram of a bucket over all sections, for every section that has it."""
    sizes = asked["size"].to_pylist()
    keys = np.concatenate([np.cumsum(_unpack(steps.as_py(), n)) for steps, n in zip(asked["steps"], sizes)])
    counts = np.concatenate([_unpack(counts.as_py(), n) for counts, n in zip(asked["counts"], sizes)])
    _, which = np.unique(keys, return_inverse=True)
    parts = np.split(np.bincount(which, counts)[which], np.cumsum(sizes)[:-1])
    return pa.table([asked["section"], asked["bucket"], asked["size"],
                     pa.array([_pack(part) for part in parts], _SUMS.field("sums").type)], schema=_SUMS)


def _score(sections: pa.Table, answers: pa.Table) -> pa.Table:
    """Score the documents of a section by the corpus counts of its n-grams."""
    row, = sections.to_pylist()
    sizes, keys = _read_section(row)
    answers = answers.sort_by("bucket")
    sums = np.concatenate([_unpack(part.as_py(), n) for part, n in zip(answers["sums"], answers["size"].to_pylist())])
    n_words, n_texts = sums[:2].astype(np.int64)

    # Equal n-grams lie together in this order, and among them those of one document.
    order = np.argsort(keys, kind="stable")
    rows = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    keys, owners = keys[order], np.tile(rows, 3)[order]
    new = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
    everywhere, own = np.empty((2, len(keys)), dtype=np.int64)
    everywhere[order] = sums[1 + np.cumsum(new)]
    new[1:] |= owners[1:] != owners[:-1]
    n = np.diff(np.append(np.flatnonzero(new), len(keys)))
    own[order] = np.repeat(n, n)

    word, pair, triple = everywhere.reshape(3, -1)
    _, other_pair, other_triple = (everywhere - own).reshape(3, -1)
    firsts = (np.cumsum(sizes) - sizes)[sizes > 0]
    word_before, pair_before = np.roll(word, 1), np.roll(pair, 1)
    word_before[firsts] = pair_before[firsts] = n_texts
    share = np.where(other_triple > 0, other_triple / pair_before, np.where(
        other_pair > 0, BACKOFF * other_pair / word_before, BACKOFF ** 2 * word / max(n_words, 1)))
    return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "n_words": sizes,
                     "log_score": np.bincount(rows, np.log(share), len(sizes))})


def language_model_scores(documents: DataFrame, *, frequent_windows: int = FREQUENT,
                          bucket_windows: int = BUCKET_WINDOWS) -> DataFrame:
    """Score every document with a three-word stupid-backoff model counted over all documents.

    Words are longest pieces without ASCII white space, A-Z lower-cased; every word of the corpus is
    counted. Two start marks precede each text. Word c after words a and b scores count(abc) / count(ab),
    with abc counted in the other documents; if none has it, 0.4 * count(bc) / count(b), with bc counted
    there; if none has that either, 0.16 * count(c) / count(all words). Returns doc_id, n_words, log_score
    (sum of natural logarithms) and mean_log_score. A null or wordless text has 0 words, score 0 and a
    null mean. Repeated documents count each. ``doc_id`` must be unique; other columns are ignored.

    Documents are counted together until they hold ``frequent_windows`` words and texts, so that a frequent n-gram is
    sent once for all of them. This and ``bucket_windows`` set how work is spread and do not change results.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(BUCKETS, n_bytes // _BYTES_PER_WORD // bucket_windows)
    # Both uses of the sections read the same shuffled rows, so texts are split and hashed once.
    sections = texts.mapInArrow(_sections(frequent_windows), _SECTION_COLUMNS).repartition("section")
    sums = (sections.mapInArrow(_ask(buckets), _ASKED_COLUMNS).groupBy("bucket")
            .applyInArrow(_add_up, _SUM_COLUMNS))
    parts = (sections.groupBy("section").cogroup(sums.groupBy("section"))
             .applyInArrow(_score, "doc_id long, n_words long, log_score double"))
    return (parts.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"),
                                        F.sum("log_score").alias("log_score"))
            .withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words"))))
