"""Pack documents into training sequences in the order in which they are stored.

A task sees its documents as one stream of tokens and cuts it into sequences. Cuts may fall behind a
document (free), behind a sentence, or, in long stretches without sentence ends, at fixed steps; a
cut within a document costs as much as some tokens of padding. Dynamic programming finds the cuts of
least cost. The padding of a sequence falls evenly with its length, so the best earlier cut is the head
of a monotone queue over the cuts in reach; lengths that need no padding at all are looked up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm import spans
from orderlens.llm.token_table import checksums
from orderlens.llm.tokens import (
    END_ID, WORD_TOKENIZER_FILE, WordEncoder, default_tokenizer, encoder, token_bytes, with_end,
)

CAPACITY = 4096

# Costs in tokens of padding: of a cut behind a sentence, of one elsewhere in a document, and of any
# sequence, which settles ties in favour of fewer sequences.
SENTENCE_CUT = 16
INNER_CUT = 64
SEQUENCE = 1

# Shorter sequences are always padded: they are of little use.
SHORTEST_UNPADDED = 64

# A stretch of more tokens without a sentence end may be cut at every such step.
STRETCH = 64

_SENTENCE_END = re.compile(r"[.!?…。！？]+[\"')\]»”’]*")
_WORD_END = "</w>"

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long")


def sentence_ends(vocabulary: dict[str, int]) -> np.ndarray:
    """For each id, whether its token closes a sentence."""
    ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    for token, number in vocabulary.items():
        if token.endswith(_WORD_END):
            text = token_bytes(token.removesuffix(_WORD_END)).decode("utf-8", "replace")
            ends[number] = _SENTENCE_END.fullmatch(text) is not None
    return ends


def possible_cuts(ids: np.ndarray, bounds: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the stream ``ids`` of documents within ``bounds`` may be cut, and the cost of each cut.

    A sentence end just before a document's end id is no place to cut.
    """
    sentences = np.setdiff1d(np.flatnonzero(ends[ids]) + 1, np.concatenate([bounds, bounds[1:] - 1]))
    known = np.union1d(bounds, sentences)
    steps = (np.diff(known) - 1) // STRETCH
    number = np.arange(steps.sum()) - np.repeat(np.cumsum(steps) - steps, steps) + 1
    inner = np.repeat(known[:-1], steps) + STRETCH * number
    places = np.concatenate([bounds, sentences, inner])
    costs = np.repeat([0, SENTENCE_CUT, INNER_CUT], [len(bounds), len(sentences), len(inner)])
    order = np.argsort(places, kind="stable")
    return places[order], costs[order]


def best_cuts(places: np.ndarray, costs: np.ndarray, capacity: int) -> np.ndarray:
    """The cuts, first and last place included, that minimise padding plus the costs of cuts.

    A sequence is padded to ``capacity`` unless its length is a power of two and at least
    ``SHORTEST_UNPADDED``. Neighbouring places must not be further apart than ``capacity``.
    """
    unpadded = []
    for power in range(SHORTEST_UNPADDED.bit_length() - 1, capacity.bit_length()):
        at = np.searchsorted(places, places - (1 << power))
        js = np.flatnonzero(places[at] == places - (1 << power))
        unpadded.append(np.stack([js, at[js]]))
    ends, starts = np.concatenate(unpadded, axis=1)
    order = np.argsort(ends, kind="stable")
    starts, next_start = starts[order].tolist(), 0
    last_start = np.searchsorted(ends[order], np.arange(len(places)), side="right").tolist()
    place, cost = places.tolist(), (costs + SEQUENCE).tolist()
    # Per cut: the least cost up to it, that cost plus its place (what the queue compares), its source.
    least, shifted, before, queue, head = [0], [0], [0], [0], 0
    for j in range(1, len(place)):
        here = place[j]
        reach = here - capacity
        while place[queue[head]] < reach:
            head += 1
        source = queue[head]
        total = shifted[source] - reach
        while next_start < last_start[j]:
            i = starts[next_start]
            next_start += 1
            if least[i] < total:
                total, source = least[i], i
        total += cost[j]
        least.append(total)
        before.append(source)
        key = total + here
        shifted.append(key)
        while len(queue) > head and shifted[queue[-1]] >= key:
            queue.pop()
        queue.append(j)
    chosen = [len(place) - 1]
    while chosen[-1]:
        chosen.append(before[chosen[-1]])
    return places[chosen[::-1]]


def pack_in_order(documents: DataFrame, tokenizer: str | None = None, *, capacity: int = CAPACITY,
                  end_id: int = END_ID) -> DataFrame:
    """Place the tokens of all documents in sequences of at most ``capacity`` tokens, in stored order.

    ``tokenizer`` is the file of a BPE of whole words. Returns one row per piece: doc_id, start (its
    document's tokens before it), length, ids_crc32, doc_tokens (with the end id), sequence_id and
    offset (where it begins in the sequence). A null or empty text is one piece that holds the end
    id; rows with equal doc_id are packed each. Other columns are ignored; an empty table gives no
    rows. Cuts are the best ones within each run of about 2 MB of text; no text is shuffled, and a
    repeated task gives the same sequences.
    """
    path = tokenizer or default_tokenizer(WORD_TOKENIZER_FILE)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(path, WordEncoder)
        ends = sentence_ends(known.tokenizer.get_vocab(with_added_tokens=False))
        ends = np.append(ends, np.zeros(max(0, known.tokenizer.get_vocab_size() - len(ends)), dtype=bool))
        sequence = TaskContext.get().partitionId() << 32
        for batch in batches:
            for run in spans.runs(batch["text"]):
                ids, bounds = with_end(*known.encode(run), end_id)
                cuts = best_cuts(*possible_cuts(ids, bounds, ends), capacity)
                edges = np.union1d(cuts, bounds)
                starts = edges[:-1]
                row = np.searchsorted(bounds, starts, side="right") - 1
                window = np.searchsorted(cuts, starts, side="right") - 1
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(run.first, run.rows).take(pa.array(row)),
                    pa.array(starts - bounds[row]), pa.array(np.diff(edges)),
                    pa.array(checksums(ids, edges)), pa.array(np.diff(bounds)[row]),
                    pa.array(sequence + window), pa.array(starts - cuts[window]),
                ], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
                sequence += len(cuts) - 1

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(pack, PIECES))
