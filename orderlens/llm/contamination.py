"""Find benchmark items inside documents by SimHash windows of each item's size.

A document is read in windows as long as the items. A window that is similar to an item shares most
of its word shingles with it, so windows with fewer shingles of the benchmark are passed over; every
other one gets a SimHash. Fingerprints are cut in
four blocks: two fingerprints within the radius agree in some block up to a quarter of it, so
looking up each block in an index of all near values finds every item within the radius. The
candidates are then compared exactly, by shingles weighted with their number of occurrences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm import spans

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# Shingle sets of weighted similarity 0.8 differ in about 10 of 64 bits, with a standard deviation
# of 3.
RADIUS = 19
BLOCKS = 4
BLOCK_BITS = 64 // BLOCKS

# Items that are indexed and sent to the tasks at a time; larger benchmarks take several passes.
ITEMS_PER_PASS = 2_000

_NEAR = np.flatnonzero(np.bitwise_count(np.arange(1 << BLOCK_BITS, dtype=np.uint32)) <= RADIUS // BLOCKS)
_SHIFTS = np.arange(64, dtype=np.uint64)


def _signs(hashes: np.ndarray) -> np.ndarray:
    return ((hashes[:, None] >> _SHIFTS) & np.uint64(1)).astype(np.int32) * 2 - 1


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    return ((sums > 0).astype(np.uint64) << _SHIFTS).sum(axis=1, dtype=np.uint64)


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Sum of smaller over sum of larger numbers of occurrences, over all shingles of both."""
    values, which = np.unique(np.concatenate([a, b]), return_inverse=True)
    ours = np.bincount(which[:len(a)], minlength=len(values))
    theirs = np.bincount(which[len(a):], minlength=len(values))
    return np.minimum(ours, theirs).sum() / max(np.maximum(ours, theirs).sum(), 1)


@dataclass(frozen=True)
class ItemIndex:
    """Items with their shingles, fingerprints and, per block, the items near each block value."""

    ids: np.ndarray
    words: np.ndarray
    shingles: list[np.ndarray]
    known: np.ndarray
    prints: np.ndarray
    order: np.ndarray
    bounds: np.ndarray

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a fingerprint and an item within the radius: their positions."""
        pairs = []
        for block in range(BLOCKS):
            value = (prints >> np.uint64(block * BLOCK_BITS)) & np.uint64((1 << BLOCK_BITS) - 1)
            at = block * (1 << BLOCK_BITS) + value.astype(np.int64)
            counts = self.bounds[at + 1] - self.bounds[at]
            window = np.repeat(np.arange(len(prints)), counts)
            place = np.arange(len(window)) + np.repeat(self.bounds[at] - np.cumsum(counts) + counts, counts)
            item = self.order[place]
            close = np.bitwise_count(prints[window] ^ self.prints[item]) <= RADIUS
            pairs.append(window[close] * len(self.ids) + item[close])
        return np.divmod(np.unique(np.concatenate(pairs)), len(self.ids))


def index_items(ids: list[int], texts: list[str]) -> ItemIndex:
    """Index benchmark items; those without a word are left out."""
    words, shingles, kept = [], [], []
    for run in spans.runs(pa.array(texts, type=pa.string())):
        found = spans.words(run, spans.PUNCTUATION)
        hashes = found.hashes(lower=True)
        for row in range(run.rows):
            own = hashes[found.firsts[row]:found.firsts[row + 1]]
            if len(own):
                kept.append(ids[run.first + row])
                words.append(len(own))
                shingles.append(spans.window_hashes(own, min(SHINGLE_WORDS, len(own))))
    prints = np.array([_fingerprints(_signs(x).sum(axis=0)[None])[0] for x in shingles], dtype=np.uint64)
    keys, items = [], []
    for block in range(BLOCKS):
        value = (prints >> np.uint64(block * BLOCK_BITS)) & np.uint64((1 << BLOCK_BITS) - 1)
        keys.append((block * (1 << BLOCK_BITS) + (value.astype(np.int64)[:, None] ^ _NEAR)).ravel())
        items.append(np.repeat(np.arange(len(prints)), len(_NEAR)))
    keys, items = np.concatenate(keys).astype(np.int64), np.concatenate(items).astype(np.int64)
    order = np.argsort(keys, kind="stable")
    bounds = np.searchsorted(keys[order], np.arange(BLOCKS * (1 << BLOCK_BITS) + 1))
    return ItemIndex(np.array(kept, dtype=np.int64), np.array(words, dtype=np.int64), shingles,
                     np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *shingles])), prints,
                     items[order].astype(np.int32), bounds)


def _matches(run: spans.Run, index: ItemIndex, seen: np.ndarray) -> list[tuple[int, int, int, float]]:
    """Row, item, first word and similarity of the best window of each item found in each row."""
    words = spans.words(run, spans.PUNCTUATION)
    hashes = words.hashes(lower=True)
    best: dict[tuple[int, int], tuple[float, int]] = {}
    for width in np.unique(np.minimum(index.words, SHINGLE_WORDS)).tolist():
        values = spans.window_hashes(hashes, width)
        hits = np.flatnonzero(seen[values >> np.uint64(40)])
        if not len(hits):
            continue
        hits = hits[index.known[np.minimum(np.searchsorted(index.known, values[hits]),
                                           len(index.known) - 1)] == values[hits]]
        hits = hits[words.rows[hits] == words.rows[hits + width - 1]]
        known = np.zeros(len(hashes), dtype=bool)
        known[hits] = True
        for row in np.unique(words.rows[hits]).tolist():
            start, end = words.firsts[row], words.firsts[row + 1]
            for size in np.unique(index.words[np.minimum(index.words, SHINGLE_WORDS) == width]).tolist():
                count = size - width + 1  # shingles in a window
                # A similar window shares most of its shingles with one item.
                shared = np.concatenate([[0], np.cumsum(known[start:end])])
                last = max(int(end - start) - size + 1, 0)
                windows = np.flatnonzero(
                    shared[count:count + last] - shared[:last] >= SIMILARITY * count)
                for part in np.array_split(windows, -(-len(windows) // 4096) or 1):
                    if not len(part):
                        continue
                    low, high = part[0], part[-1] + count
                    sums = np.zeros((high - low + 1, 64), dtype=np.int32)
                    np.cumsum(_signs(values[start + low:start + high]), axis=0, out=sums[1:])
                    prints = _fingerprints(sums[part - low + count] - sums[part - low])
                    for at, item in zip(*(x.tolist() for x in index.near(prints))):
                        if index.words[item] != size:
                            continue
                        first = start + part[at]
                        alike = weighted_similarity(values[first:first + count], index.shingles[item])
                        if alike >= SIMILARITY and alike > best.get((row, item), (0.0, 0))[0]:
                            best[row, item] = alike, int(part[at])
    return [(row, item, first, alike) for (row, item), (alike, first) in best.items()]


def contaminated_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark items that occur in each document, in the same or nearly the same words.

    Words are runs of letters and digits, with A-Z lower-cased. An item is found where a window of
    its size has a weighted similarity of 0.8 or more on five-word shingles (items with fewer words
    are one shingle). Returns one row per document and item: doc_id, item_id, first_word (position
    of the best window), similarity. Null and wordless texts match nothing; documents that contain no
    item are not returned; repeated items each match. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text")
    schema = "doc_id long, item_id long, first_word long, similarity double"

    result = documents.sparkSession.createDataFrame([], schema)
    part: list = []
    for row in items.toLocalIterator():
        part.append(row)
        if len(part) == ITEMS_PER_PASS:
            result, part = result.union(texts.mapInArrow(_search(part), schema)), []
    return result.union(texts.mapInArrow(_search(part), schema)) if part else result


def _search(items: list) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that looks for ``items`` (item_id, text) in its documents."""
    index = index_items([row[0] for row in items], [row[1] for row in items])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << 24, dtype=bool)
        seen[index.known >> np.uint64(40)] = True
        for batch in batches:
            for run in spans.runs(batch["text"]):
                found = _matches(run, index, seen) if len(index.ids) else []
                rows, item, first, alike = (list(x) for x in zip(*found)) if found else ([],) * 4
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(run.first, run.rows).take(pa.array(rows, pa.int64())),
                    pa.array(index.ids[np.array(item, dtype=np.int64)]),
                    pa.array(first, pa.int64()), pa.array(alike, pa.float64()),
                ], names=["doc_id", "item_id", "first_word", "similarity"])

    return search
