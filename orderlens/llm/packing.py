"""Pack documents into training sequences of a fixed number of tokens, nearly without gaps.

Pieces are spread at random over partitions, and each partition is packed by best-fit decreasing.
Dual feasible functions give a lower bound on the number of sequences that any packing of the
partition needs; a partition that meets its bound is certified and stays as it is. The others
hand their loosely filled sequences on, and these meet in new partitions and are packed again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm import spans
from orderlens.llm.token_table import checksums
from orderlens.llm.tokens import END_ID, default_tokenizer, encoder, with_end
from orderlens.storage import new_run_folder, write_and_read

CAPACITY = 1024
PARTITION_PIECES = 50_000
ROUNDS = 3

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = f"{PIECES}, sequence_id long, offset long, open boolean"
PIECE_NAMES = ["doc_id", "piece", "start", "length", "ids_crc32"]
PLACED_NAMES = [*PIECE_NAMES, "sequence_id", "offset", "open"]


def token_pieces(documents: DataFrame, tokenizer: str | None = None, *, capacity: int = CAPACITY,
                 end_id: int = END_ID) -> DataFrame:
    """Each document's ids with the end id, cut only where they exceed ``capacity``.

    The first piece of a cut document takes the remainder, the others are full.
    """
    path = tokenizer or default_tokenizer()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in spans.runs(batch["text"]):
                ids, bounds = with_end(*encoder(path).encode(run), end_id)
                totals = np.diff(bounds)
                counts = -(-totals // capacity)
                rows = np.repeat(np.arange(run.rows), counts)
                piece = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
                ends = totals[rows] - (counts[rows] - 1 - piece) * capacity
                starts = np.where(piece == 0, 0, ends - capacity)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(run.first, run.rows).take(pa.array(rows)),
                    pa.array(piece.astype(np.int32)), pa.array(starts), pa.array(ends - starts),
                    pa.array(checksums(ids, np.append(bounds[rows] + starts, bounds[-1]))),
                ], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(cut, PIECES))


def sequences_needed(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that hold ``lengths``, by dual feasible functions.

    One family rounds lengths above ``capacity - e`` up to a whole sequence and drops those below
    ``e``; the other rounds multiples of ``capacity / (k + 1)`` down to steps of ``1 / k``. Any sum
    of such values over one sequence is at most one sequence.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    bound = -(-int(counts @ sizes) // capacity)
    over = np.concatenate([np.cumsum(counts[::-1])[::-1], [0]])
    tokens = np.concatenate([np.cumsum((counts * sizes)[::-1])[::-1], [0]])
    e = np.arange(1, capacity // 2 + 1)
    whole = over[capacity - e + 1]
    between = tokens[e] - tokens[capacity - e + 1]
    bound = max(bound, int((whole + -(-between // capacity)).max(initial=0)))
    for k in range(1, 21):
        exact = sizes * (k + 1) % capacity == 0
        steps = np.where(exact, sizes * k, sizes * (k + 1) // capacity * capacity)
        bound = max(bound, -(-int(counts @ steps) // (k * capacity)))
    return bound


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Each piece's sequence and offset, and the number of sequences.

    Longest first, a piece goes where it leaves the smallest gap. Gaps are whole numbers, so the
    sequences with each gap are a stack and a bit mask tells which stacks are not empty.
    """
    sequence = np.zeros(len(lengths), dtype=np.int64)
    offset = np.zeros(len(lengths), dtype=np.int64)
    stacks: list[list[int]] = [[] for _ in range(capacity + 1)]
    mask, used = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = mask >> length
        if fitting:
            gap = length + (fitting & -fitting).bit_length() - 1
            chosen = stacks[gap].pop()
            if not stacks[gap]:
                mask ^= 1 << gap
        else:
            gap, chosen, used = capacity, used, used + 1
        sequence[i], offset[i] = chosen, capacity - gap
        if gap > length:
            stacks[gap - length].append(chosen)
            mask |= 1 << (gap - length)
    return sequence, offset, used


def _packer(capacity: int, turn: int) -> Callable[[pa.Table], pa.Table]:
    def pack(group: pa.Table) -> pa.Table:
        return _pack(group, capacity, turn)

    return pack


def _pack(group: pa.Table, capacity: int, turn: int) -> pa.Table:
    """Pack one partition; keep an earlier packing of the same pieces if it needs no more."""
    lengths = group["length"].to_numpy()
    sequence, offset, used = best_fit_decreasing(lengths, capacity)
    base = (turn << 58) + (group["part"][0].as_py() << 32)
    if turn:
        earlier = group["sequence_id"].to_numpy()
        if len(np.unique(earlier)) <= used:
            return group.select(PLACED_NAMES[:-1]).append_column(
                "open", pa.array(np.zeros(len(lengths), dtype=bool)))
    certified = used <= sequences_needed(lengths, capacity)
    filled = np.bincount(sequence, weights=lengths, minlength=used)
    loose = filled < capacity if not certified else np.arange(used) == np.argmin(filled)
    return (group.select(PIECE_NAMES).append_column("sequence_id", pa.array(base + sequence))
            .append_column("offset", pa.array(offset)).append_column("open", pa.array(loose[sequence])))


def pack_documents(documents: DataFrame, tokenizer: str | None = None, *,
                   capacity: int = CAPACITY, partition_pieces: int = PARTITION_PIECES) -> DataFrame:
    """Place the tokens of all documents in sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start (its document's tokens before it), length,
    ids_crc32, sequence_id and offset (where it begins in the sequence). Sequences have no inner
    gaps. A null or empty text is one piece that holds the end id. Other columns are ignored; an
    empty table gives no rows. In the last round a certified partition hands on only its emptiest
    sequence, so the packing exceeds the partitions' bounds by few sequences.
    """
    folder = new_run_folder(documents.sparkSession, "packing")
    waiting = write_and_read(token_pieces(documents, tokenizer, capacity=capacity), f"{folder}/pieces")
    key, done = F.xxhash64("doc_id", "piece"), None
    for turn in range(ROUNDS):
        pieces = waiting.count()
        if turn and not pieces:
            break
        parts = -(-pieces // partition_pieces) or 1
        placed = write_and_read(
            waiting.withColumn("part", F.pmod(key, F.lit(parts))).groupBy("part")
            .applyInArrow(_packer(capacity, turn), PLACED), f"{folder}/round-{turn}")
        last = parts == 1 or turn == ROUNDS - 1
        settled = (placed if last else placed.where("not open")).drop("open")
        done = settled if done is None else done.union(settled)
        if last:
            break
        waiting, key = placed.where("open").drop("open"), F.xxhash64("sequence_id")
    return done
