"""Words, lines and shingles of Arrow text columns as numpy arrays.

Tasks work on whole Arrow batches: a batch is cut into runs of rows of a few megabytes, and each run
is split and hashed with array operations, so no Python code runs per word. Hashes are 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes that one run of rows holds; a longer text is a run of its own.
RUN_BYTES = 1 << 21

# Bits of a shingle's value in a shingle set; the other bits of a sort key hold the row in its run.
SET_BITS = 46
RUN_ROWS = 1 << (63 - SET_BITS)

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])

# ASCII bytes that are neither letters nor digits: words cut there carry no punctuation.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_tables: dict[str, np.ndarray] = {"up": _powers(_BASE, 1), "down": _powers(_INVERSE, 1)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, grown when a longer run comes."""
    if len(_tables["up"]) < n:
        size = max(n, RUN_BYTES + 1)
        _tables.update(up=_powers(_BASE, size), down=_powers(_INVERSE, size))
    return _tables["up"], _tables["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values = values * np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@dataclass(frozen=True)
class Run:
    """Neighbouring rows of a text column: all their bytes, and where each row begins."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def count(self, member: np.ndarray) -> np.ndarray:
        """Per row, the number of bytes for which the 256-entry table ``member`` is true."""
        sums = np.zeros(len(self.data) + 1, dtype=np.int64)
        np.cumsum(member[self.data], out=sums[1:])
        return np.diff(sums[self.bounds])


def runs(texts: pa.Array | pa.ChunkedArray, run_bytes: int = RUN_BYTES) -> Iterator[Run]:
    """Cut a text column into runs; a null text counts as an empty one."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer else np.zeros(0, dtype=np.uint8)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + run_bytes, side="right")) - 1
        end = min(max(end, start + 1), start + RUN_ROWS, len(texts))
        yield Run(start, data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start])
        start = end


@dataclass(frozen=True)
class Spans:
    """Words or lines of a run: byte bounds, the row of each, and each row's first and last."""

    run: Run
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    firsts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    def hashes(self, *, lower: bool = False) -> np.ndarray:
        """One hash per span; ``lower`` treats A-Z as a-z."""
        up, down = _power_tables(len(self.run.data) + 1)
        values = (_LOWER_VALUES if lower else _BYTE_VALUES)[self.run.data]
        values *= up[:len(values)]
        sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values, out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * down[self.starts])


def spans_at(run: Run, starts: np.ndarray, ends: np.ndarray) -> Spans:
    """Spans from sorted byte bounds that lie within the rows of ``run``."""
    firsts = np.searchsorted(starts, run.bounds, side="left")
    firsts[-1] = len(starts)
    return Spans(run, starts, ends, np.repeat(np.arange(run.rows), np.diff(firsts)), firsts)


def words(run: Run, between: np.ndarray = WHITE_SPACE) -> Spans:
    """The words of each row: longest pieces without a byte of the table ``between``."""
    inside = np.zeros(len(run.data) + 2, dtype=bool)
    np.logical_not(between[run.data], out=inside[1:-1])
    change = inside[1:] != inside[:-1]
    begins, stops = change & inside[1:], change & inside[:-1]
    cuts = run.bounds[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # two rows' words that touch
    begins[cuts] = True
    stops[cuts] = True
    return spans_at(run, np.flatnonzero(begins), np.flatnonzero(stops))


def lines(run: Run) -> Spans:
    """The lines of each row, split at line feeds; an empty row has one empty line."""
    feeds = np.flatnonzero(run.data == 0x0A)
    starts = np.sort(np.concatenate([run.bounds[:-1], feeds + 1]), kind="stable")
    ends = np.sort(np.concatenate([run.bounds[1:], feeds]), kind="stable")
    counts = np.diff(np.searchsorted(feeds, run.bounds)) + 1
    firsts = np.concatenate([[0], np.cumsum(counts)])
    return Spans(run, starts, ends, np.repeat(np.arange(run.rows), counts), firsts)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of ``size`` neighbouring values, by its first position."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total = total * _BASE + hashes[k:k + n]
    return mix(total)


def shingles(spans: Spans, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first positions of the windows of ``size`` words that stay within a row."""
    windows = window_hashes(hashes, size)
    inside = spans.rows[:len(windows)] == spans.rows[size - 1:size - 1 + len(windows)]
    at = np.flatnonzero(inside)
    return windows[at], at


def shingle_sets(spans: Spans, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingles, sorted, one row after the other: values and row bounds.

    A row with fewer words than ``size`` has its whole word sequence as its only shingle; a row
    without words has none. Values have ``SET_BITS`` bits, which leaves room for the row number in
    one sortable key.
    """
    values, at = shingles(spans, hashes, size)
    rows = spans.rows[at]
    short = np.flatnonzero((spans.counts > 0) & (spans.counts < size))
    if len(short):
        whole = np.zeros(len(short), dtype=np.uint64)
        for k in range(size - 1):
            has = spans.counts[short] > k
            word = hashes[np.minimum(spans.firsts[short] + k, len(hashes) - 1)]
            whole = np.where(has, mix(whole * _BASE + word), whole)
        values = np.concatenate([values, whole])
        rows = np.concatenate([rows, short])
    keys = np.sort((rows.astype(np.uint64) << np.uint64(SET_BITS))
                   | (values >> np.uint64(64 - SET_BITS)))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    bounds = np.searchsorted(
        keys, np.arange(spans.run.rows + 1, dtype=np.uint64) << np.uint64(SET_BITS))
    return keys & np.uint64((1 << SET_BITS) - 1), bounds
