"""Find passages that occur in several documents, also where single words differ.

Seeds are runs of words picked by minimizers, so two copies of a passage pick the same ones. Each
seed leads to its first document only, which keeps the matches linear in the seeds however often a
passage is copied. Matches of two documents are chained in order, with a cost for gaps, by a Fenwick
tree over positions; along each chain the words of both documents are then aligned, which fixes the
passage's bounds and counts its equal words.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm import spans
from orderlens.llm.narrowing import keep_likely_matches
from orderlens.storage import new_run_folder, write_and_read

SEED_WORDS = 6
# Of this many neighbouring seeds the one that hashes lowest is picked, so SEED_WORDS + SEED_WINDOW - 1
# equal words in a row always share a seed.
SEED_WINDOW = 5

SEED_GAIN = 8.0
GAP_COST = 0.1

LEAST_WORDS = 50
LEAST_EQUAL = 0.8

# Words beyond the ends of a chain that are still compared, as its next seeds may lead elsewhere.
MARGIN = 64

# Chains into one text that a task cuts together, about.
CHAINS_PER_PART = 1000

# Words that are compared at once.
GROUP_SIZE = 1 << 18


def _word_hashes(run: spans.Run) -> tuple[spans.Spans, np.ndarray]:
    words = spans.words(run, spans.PUNCTUATION)
    return words, words.hashes(lower=True)


def picked_seeds(words: spans.Spans, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Minimizers of every row: seed hashes and the positions of their first words in the run."""
    seeds, at = spans.shingles(words, hashes, SEED_WORDS)
    rows = words.rows[at]
    if not len(seeds):
        return seeds, at
    padded = np.concatenate([seeds, np.full(SEED_WINDOW - 1, np.iinfo(np.uint64).max, dtype=np.uint64)])
    least = np.lib.stride_tricks.sliding_window_view(padded, SEED_WINDOW).argmin(axis=1)
    starts = np.arange(len(seeds))
    whole = np.zeros(len(seeds), dtype=bool)  # windows within one row; a shorter row has one window
    whole[:max(len(seeds) - SEED_WINDOW + 1, 0)] = (
        rows[SEED_WINDOW - 1:] == rows[:max(len(seeds) - SEED_WINDOW + 1, 0)])
    picked = np.unique((starts + least)[whole])
    return seeds[picked], at[picked]


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in spans.runs(batch["text"]):
            words, hashes = _word_hashes(run)
            seeds, at = picked_seeds(words, hashes)
            rows = words.rows[at]
            yield pa.RecordBatch.from_arrays([
                pa.array(seeds.view(np.int64)),
                batch["doc_id"].slice(run.first, run.rows).take(pa.array(rows)),
                pa.array((at - words.firsts[rows]).astype(np.int32)),
            ], names=["seed", "doc_id", "at"])


def chains(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Cut matches (position x in one text, y in the other) into chains that ascend in both.

    A match gains ``SEED_GAIN`` and each word between two matches of a chain costs ``GAP_COST``, in
    both texts. The cost is a difference of sums, so the best earlier match is a prefix maximum, which
    a Fenwick tree over y holds. Matches are sorted by x and y.
    """
    order = np.lexsort((y, x))
    x, y = x[order], y[order]
    if len(x) > 1 and (np.diff(x) > 0).all() and (np.diff(y) > 0).all():
        # Everything ascends: no match is ever better left out, only gaps that cost too much part it.
        gaps = GAP_COST * (np.diff(x) + np.diff(y))
        if (gaps < SEED_GAIN).all():
            return [order]
    ranks = np.searchsorted(np.unique(y), y) + 1
    size = int(ranks.max())
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (size + 1)
    score, before = np.zeros(len(x)), np.full(len(x), -1)
    start = 0
    for i in range(len(x)):
        if i and x[i] != x[i - 1]:  # matches at the same x can't follow each other
            for j in range(start, i):
                entry, k = (score[j] + GAP_COST * (x[j] + y[j]), j), int(ranks[j])
                while k <= size:
                    if tree[k] < entry:
                        tree[k] = entry
                    k += k & -k
            start = i
        best, k = (-np.inf, -1), int(ranks[i]) - 1
        while k > 0:
            best = max(best, tree[k])
            k -= k & -k
        gain = best[0] - GAP_COST * (x[i] + y[i])
        score[i] = SEED_GAIN + max(gain, 0.0)
        before[i] = best[1] if gain > 0 else -1
    found, free = [], np.ones(len(x), dtype=bool)
    for i in np.argsort(-score, kind="stable").tolist():
        chain = []
        while i >= 0 and free[i]:
            free[i] = False
            chain.append(i)
            i = int(before[i])
        if chain:
            found.append(order[chain[::-1]])
    return found


def _extend(back: np.ndarray, ahead: np.ndarray, missing: int, least_equal: float) -> tuple[int, int]:
    """How far to extend a passage both ways, given which words beyond its ends are equal.

    Each equal word gains and each other word costs, so that the sum is zero at a share of
    ``least_equal``. The best sum wins among the extensions by at least ``missing`` words, if there are
    any. An extension ends with an equal word.
    """
    steps, gains = [], []
    for same in (back, ahead):
        steps.append(np.append(0, np.flatnonzero(same) + 1))
        gains.append(np.append(0.0, np.cumsum(same - least_equal))[steps[-1]])
    if missing > 0:
        total = gains[0][:, None] + gains[1]
        enough = steps[0][:, None] + steps[1] >= missing
        if enough.any():
            i, j = np.unravel_index(np.where(enough, total, -np.inf).argmax(), total.shape)
            return int(steps[0][i]), int(steps[1][j])
    return int(steps[0][gains[0].argmax()]), int(steps[1][gains[1].argmax()])


def align(a: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray, least_words: int = LEAST_WORDS,
          least_equal: float = LEAST_EQUAL) -> tuple[int, int, int, int, int]:
    """Bounds in ``a`` and ``b`` of the passage along a chain, and its number of equal words.

    Seeds on one diagonal are compared word by word, with everything between them. Where the diagonal
    changes, words were put in or left out there; both sides are extended while words are equal. The
    ends of the chain are extended through other words too, as long as enough words are equal.
    """
    last = np.append(np.flatnonzero(np.diff(x - y)), len(x) - 1)
    first = np.append(0, last[:-1] + 1)
    equal, end_a, end_b, start = 0, 0, 0, None
    for f, e in zip(first.tolist(), last.tolist()):
        i, j, stop = int(x[f]), int(y[f]), int(x[e]) + SEED_WORDS
        room = min(i - end_a, j - end_b)
        differs = np.flatnonzero(a[i - room:i][::-1] != b[j - room:j][::-1]) if room > 0 else []
        back = int(differs[0]) if len(differs) else max(room, 0)
        skip = max(end_a - i, end_b - j, 0)
        i, j = i - back + skip, j - back + skip
        if start is None:
            start = i, j
        room = min(len(a) - stop, len(b) - (j + stop - i))
        ahead = np.flatnonzero(a[stop:stop + room] != b[j + stop - i:j + stop - i + room])
        stop += int(ahead[0]) if len(ahead) else max(room, 0)
        if stop > i:
            equal += int((a[i:stop] == b[j:j + stop - i]).sum())
            end_a, end_b = stop, j + stop - i
    start_a, start_b = start
    room = min(start_a, start_b)
    back = (a[start_a - room:start_a] == b[start_b - room:start_b])[::-1]
    room = min(len(a) - end_a, len(b) - end_b)
    ahead = a[end_a:end_a + room] == b[end_b:end_b + room]
    missing = least_words - min(end_a - start_a, end_b - start_b)
    before, after = _extend(back, ahead, missing, least_equal)
    equal += int(back[:before].sum() + ahead[:after].sum())
    return start_a - before, end_a + after, start_b - before, end_b + after, equal


def _within(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _bounds(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def _groups(sizes: np.ndarray) -> Iterator[slice]:
    """Cut rows into groups of ``GROUP_SIZE`` in all; a larger row is a group of its own."""
    bounds, start = _bounds(sizes), 0
    while start < len(sizes):
        end = max(int(np.searchsorted(bounds, bounds[start] + GROUP_SIZE, side="right")) - 1, start + 1)
        yield slice(start, end)
        start = end


def align_straight(a: np.ndarray, b: np.ndarray, a_bounds: np.ndarray, b_bounds: np.ndarray, x: np.ndarray,
                   y: np.ndarray, sizes: np.ndarray, least_words: int = LEAST_WORDS,
                   least_equal: float = LEAST_EQUAL) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``align`` finds for many chains at once that keep to one diagonal each.

    Chain k runs from ``a[x[k]]`` and ``b[y[k]]`` over ``sizes[k]`` words. It may be extended by up to
    ``MARGIN`` words each way, within its two rows of bounds (first and end, one column per chain).
    Returns how many words each passage begins before its chain, its length and its equal words. A
    passage that can't reach ``least_words`` has length 0.
    """
    steps, each = np.arange(MARGIN), np.arange(len(x))
    room = np.minimum(np.minimum(x - a_bounds[0], y - b_bounds[0]), MARGIN)
    inside = steps < room[:, None]
    back = inside & (a[np.where(inside, x[:, None] - 1 - steps, 0)] == b[np.where(inside, y[:, None] - 1 - steps, 0)])
    i, j = x + sizes, y + sizes
    room = np.minimum(np.minimum(a_bounds[1] - i, b_bounds[1] - j), MARGIN)
    inside = steps < room[:, None]
    ahead = inside & (a[np.where(inside, i[:, None] + steps, 0)] == b[np.where(inside, j[:, None] + steps, 0)])
    sums = _bounds(a[_within(x, sizes)] == b[_within(y, sizes)])
    ends = _bounds(sizes)
    equal = sums[ends[1:]] - sums[ends[:-1]]

    runs, gains, counts = [], [], []
    for same in (back, ahead):
        run = np.where(same.all(axis=1), MARGIN, same.argmin(axis=1))  # equal words next to the chain
        beyond = run[:, None] + steps
        same = (beyond < MARGIN) & np.take_along_axis(same, np.minimum(beyond, MARGIN - 1), axis=1)
        gain = np.where(same, np.cumsum(same - least_equal, axis=1), -np.inf)
        runs.append(run)
        gains.append(np.pad(gain, ((0, 0), (1, 0))))
        counts.append(np.pad(np.cumsum(same, axis=1), ((0, 0), (1, 0))))
    length = sizes + runs[0] + runs[1]
    # The best sum of both ways among those that reach the least length.
    missing = np.maximum(least_words - length, 0)
    best_from = np.pad(np.maximum.accumulate(gains[1][:, ::-1], axis=1)[:, ::-1], ((0, 0), (0, 1)),
                       constant_values=-np.inf)
    needed = np.clip(missing[:, None] - np.arange(MARGIN + 1), 0, MARGIN + 1)
    total = gains[0] + np.take_along_axis(best_from, needed, axis=1)
    before = np.where(missing > 0, total.argmax(axis=1), gains[0].argmax(axis=1))
    both = np.where(np.arange(MARGIN + 1) >= needed[each, before][:, None],
                    gains[0][each, before][:, None] + gains[1], -np.inf)
    after = np.where(missing > 0, both.argmax(axis=1), gains[1].argmax(axis=1))
    equal += runs[0] + runs[1] + counts[0][each, before] + counts[1][each, after]
    reached = total[each, before] > -np.inf
    return runs[0] + before, np.where(reached, length + before + after, 0), equal


def _chain_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chains of each pair of documents, with the range of the other text that they need."""
    for batch in batches:
        matches = batch["matches"].flatten()
        counts = batch["matches"].value_lengths().to_numpy()
        x, y = (matches.field(k).to_numpy().astype(np.int64) for k in (0, 1))
        pairs, bounds = np.repeat(np.arange(len(counts)), counts), _bounds(counts)
        order = np.lexsort((y, x, pairs))
        x, y = x[order], y[order]
        steps = np.diff(x), np.diff(y)
        one_chain = (steps[0] > 0) & (steps[1] > 0) & (GAP_COST * (steps[0] + steps[1]) < SEED_GAIN)
        several = np.unique(pairs[1:][(pairs[1:] == pairs[:-1]) & ~one_chain])
        others = np.setdiff1d(np.arange(len(counts)), several)
        at, sizes, of = [_within(bounds[others], counts[others])], [counts[others]], [others]
        for pair in several.tolist():
            found = chains(x[bounds[pair]:bounds[pair + 1]], y[bounds[pair]:bounds[pair + 1]])
            at += [bounds[pair] + chain for chain in found]
            sizes.append(np.array([len(chain) for chain in found]))
            of.append(np.full(len(found), pair))
        x, y = x[np.concatenate(at)], y[np.concatenate(at)]
        ends, of = _bounds(np.concatenate(sizes)), pa.array(np.concatenate(of))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(of), batch["other"].take(of),
             *(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(v)) for v in (x, y)),
             pa.array(y[ends[:-1]]), pa.array(y[ends[1:] - 1])],
            names=["doc_id", "other", "x", "y", "low", "high"])


def _chains_by_run(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Per run of texts: its first row, its words' hashes, each row's first word, its chains and their rows."""
    listed, bounds = batch["chains"].flatten(), _bounds(batch["chains"].value_lengths().to_numpy())
    for run in spans.runs(batch["text"]):
        words, hashes = _word_hashes(run)
        ends = bounds[run.first:run.first + run.rows + 1]
        yield (run.first, (hashes >> np.uint64(32)).astype(np.uint32), words.firsts,
               listed.slice(ends[0], ends[-1] - ends[0]), np.repeat(np.arange(run.rows), np.diff(ends)))


def _cut_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each chain into a text, the hashes of the words around it."""
    for batch in batches:
        for first, hashes, firsts, wanted, rows in _chains_by_run(batch):
            low = np.maximum(wanted.field("low").to_numpy() - MARGIN, 0)
            high = wanted.field("high").to_numpy() + SEED_WORDS + MARGIN
            starts = firsts[rows] + low
            sizes = np.minimum(firsts[rows] + high, firsts[rows + 1]) - starts
            for group in _groups(sizes):
                regions = pa.Array.from_buffers(pa.binary(), group.stop - group.start, [
                    None, pa.py_buffer((4 * _bounds(sizes[group])).astype(np.int32)),
                    pa.py_buffer(hashes[_within(starts[group], sizes[group])])])
                chosen = wanted.slice(group.start, group.stop - group.start)
                yield pa.RecordBatch.from_arrays(
                    [chosen.field("doc_id"), batch["other"].take(pa.array(first + rows[group])),
                     chosen.field("x"), chosen.field("y"), pa.array(low[group]), regions],
                    names=["doc_id", "other", "x", "y", "low", "region"])


def _not_covered(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[int]:
    """The passages that lie within no earlier one of the same row; rows are sorted."""
    kept, row = [], -1
    for k, (of, start, end) in enumerate(zip(rows.tolist(), starts.tolist(), ends.tolist())):
        if of != row:
            row, firsts, lasts = of, [], []  # passages that lie within no other, so both ascend
        place = bisect_right(firsts, start)
        if place and lasts[place - 1] >= end:
            continue
        kept.append(k)
        low, high = bisect_left(firsts, start), bisect_right(lasts, end)
        firsts[low:high], lasts[low:high] = [start], [end]
    return kept


def _aligner(least_words: int, least_equal: float) -> Callable:
    def passages(own: np.ndarray, firsts: np.ndarray, found: pa.StructArray, rows: np.ndarray) -> np.ndarray:
        """Per chain: first word and length in its text, the same in the other text, equal words, and
        the chain's first seed and its last."""
        regions = found.field("region").cast(pa.large_binary())
        ends = np.frombuffer(regions.buffers()[1], np.int64)[regions.offset:regions.offset + len(regions) + 1] // 4
        other = np.frombuffer(regions.buffers()[2], np.uint32)
        x, y = (found.field(name).flatten().to_numpy() for name in ("x", "y"))
        bounds, low = _bounds(found.field("x").value_lengths().to_numpy()), found.field("low").to_numpy()
        x0, y0, x1 = x[bounds[:-1]], y[bounds[:-1]] - low, x[bounds[1:] - 1]
        turns = _bounds(np.diff(x - y) != 0)
        straight = turns[bounds[1:] - 1] == turns[bounds[:-1]]
        out = np.zeros((5, len(found)), dtype=np.int64)
        chosen = np.flatnonzero(straight)
        for group in _groups(x1[chosen] - x0[chosen] + SEED_WORDS + 2 * MARGIN):
            at = chosen[group]
            row = rows[at]
            before, length, equal = align_straight(
                own, other, np.stack([firsts[row], firsts[row + 1]]), np.stack([ends[at], ends[at + 1]]),
                firsts[row] + x0[at], ends[at] + y0[at], x1[at] - x0[at] + SEED_WORDS, least_words, least_equal)
            out[:, at] = x0[at] - before, length, low[at] + y0[at] - before, length, equal
        for k in np.flatnonzero(~straight).tolist():
            text = own[firsts[rows[k]]:firsts[rows[k] + 1]]
            cut = max(int(x0[k]) - MARGIN, 0)
            start, end, other_start, other_end, equal = align(
                text[cut:x1[k] + SEED_WORDS + MARGIN], other[ends[k]:ends[k + 1]],
                x[bounds[k]:bounds[k + 1]] - cut, y[bounds[k]:bounds[k + 1]] - low[k], least_words, least_equal)
            out[:, k] = cut + start, end - start, low[k] + other_start, other_end - other_start, equal
        return np.vstack([out, x0, x1])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, own, firsts, found, rows in _chains_by_run(batch):
                start, length, other_start, other_length, equal, x0, x1 = passages(
                    own, firsts, found, rows)
                good = np.flatnonzero((np.minimum(length, other_length) >= least_words)
                                      & (equal >= least_equal * np.maximum(length, other_length)))
                source = found.field("other").to_numpy()
                # Longest chains first.
                good = good[np.lexsort([key[good] for key in (other_start, x0, source, x0 - x1, rows)])]
                good = good[_not_covered(rows[good], start[good], (start + length)[good])]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(first + rows[good])),
                     *(pa.array(column[good]) for column in (start, length, source, other_start, other_length, equal))],
                    names=PASSAGE_NAMES)

    return compare


PASSAGE_NAMES = ["doc_id", "first_word", "n_words", "source_doc_id", "source_first_word", "source_n_words",
                 "equal_words"]


def repeated_passages(documents: DataFrame, *, least_words: int = LEAST_WORDS,
                      least_equal: float = LEAST_EQUAL) -> DataFrame:
    """Passages of ``least_words`` words or more that a document shares with one of smaller doc_id.

    Words are runs of letters and digits, with A-Z lower-cased; a passage may differ in single words as
    long as ``least_equal`` of its words are equal. Returns one row per passage and source: doc_id,
    first_word (position in the document), n_words, source_doc_id, source_first_word, source_n_words and
    equal_words. A passage within a longer one of the same document is left out. The first document with a passage is only named as a source. A copy of a whole document
    is one passage. A passage without ``SEED_WORDS`` equal words in a row is missed. Where a passage's seeds lead to several earlier documents, none of which shares
    ``least_words`` words with this one, or where a passage repeats one word only, it may be missed.
    Documents without a shared passage, and null, empty or shorter texts, give no rows.
    ``doc_id`` must be unique; other columns are ignored.
    """
    folder = new_run_folder(documents.sparkSession, "repeated_passages")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    seeds = texts.mapInArrow(_seeds, "seed long, doc_id long, at int")
    firsts = write_and_read(
        seeds.groupBy("seed").agg(F.min(F.struct("doc_id", "at")).alias("first"),
                                  F.max("doc_id").alias("last"))
        .where("last > first.doc_id")
        .select("seed", F.col("first.doc_id").alias("other"), F.col("first.at").alias("other_at")),
        f"{folder}/seeds")
    matches = (keep_likely_matches(seeds, F.col("seed"), firsts, "seed").join(firsts, "seed")
               .where("doc_id != other").groupBy("doc_id", "other")
               .agg(F.collect_list(F.struct("at", "other_at")).alias("matches")))
    found = write_and_read(matches.mapInArrow(
        _chain_rows, "doc_id long, other long, x array<long>, y array<long>, low long, high long"),
        f"{folder}/chains")

    # A source may be named by very many documents. Its chains are dealt to several parts, each with a
    # copy of the text, so that they are spread over the tasks.
    busy = write_and_read(
        found.groupBy("other").count().where(F.col("count") > CHAINS_PER_PART)
        .select("other", F.ceil(F.col("count") / CHAINS_PER_PART).cast("int").alias("parts")), f"{folder}/busy")
    parts = F.coalesce("parts", F.lit(1))
    by_source = (found.join(busy, "other", "left")
                 .groupBy("other", F.pmod(F.xxhash64("doc_id"), parts).cast("int").alias("part"))
                 .agg(F.collect_list(F.struct("doc_id", "x", "y", "low", "high")).alias("chains")))
    sources = (keep_likely_matches(texts, F.col("doc_id"), found, "other").withColumnRenamed("doc_id", "other")
               .join(busy, "other", "left")
               .select("other", "text", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part")))
    regions = by_source.join(sources, ["other", "part"]).select("other", "chains", "text").mapInArrow(
        _cut_regions, "doc_id long, other long, x array<long>, y array<long>, low long, region binary")
    by_document = regions.groupBy("doc_id").agg(
        F.collect_list(F.struct("other", "x", "y", "low", "region")).alias("chains"))
    return (keep_likely_matches(texts, F.col("doc_id"), found, "doc_id").join(by_document, "doc_id")
            .select("doc_id", "chains", "text")
            .mapInArrow(_aligner(least_words, least_equal), ", ".join(f"{x} long" for x in PASSAGE_NAMES)))
