"""Compare how two tokenizers cut the same texts, and which of their ids stand for each other.

One is a byte-level BPE (A), the other a sentence-piece BPE with byte fallback (B). Both cut at spaces
and line feeds, so each worker aligns a word once and remembers the result. Most tokens of A have one
token of B with the same bytes; how many documents link such a pair is counted in vectors as long as A's
vocabulary. Only the other pairs are shuffled, and of those the frequent ones, whose number is bounded,
are looked up in the tasks.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from orderlens.llm import spans
from orderlens.llm.tokens import Encoder, default_tokenizer, pieces_of, token_bytes
from orderlens.storage import new_run_folder, write_and_read

PIECE_TOKENIZER_FILE = "piece_bpe_32k.model"

# A pair is looked up in the tasks if it makes up this share of all pairs of documents: at most so many do.
FREQUENT_PAIRS = 1 << 16

SPACE = "▁"
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
ALIGNED = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "same array<int>, same_times array<int>, pairs array<long>, pair_times array<int>")


def piece_bytes(pieces: SentencePieceProcessor) -> list[bytes]:
    """The bytes of each id: a byte token's byte, else the piece with spaces for U+2581."""
    return [bytes([int(pieces.id_to_piece(k)[3:5], 16)]) if pieces.is_byte(k)
            else pieces.id_to_piece(k).replace(SPACE, " ").encode() for k in range(pieces.get_piece_size())]


class Aligner(Encoder):
    """Cuts runs of texts into words, and knows each word's tokens by both tokenizers.

    ``encode`` gives the number of each word; the other attributes hold what is known of it.
    """

    remembered_words = 400_000

    def __init__(self, path: str, piece_path: str) -> None:
        super().__init__(path)
        self.tokenizer.encode_special_tokens = True
        self._has_special = re.compile("(?!)").search  # their strings are ordinary text here
        self.pieces = SentencePieceProcessor(model_file=piece_path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.a_bytes[number] = token_bytes(token)
        self.b_bytes = piece_bytes(self.pieces)
        same = {self.b_bytes[k]: k for k in range(len(self.b_bytes) - 1, -1, -1) if self.pieces.is_byte(k)}
        same |= {self.b_bytes[k]: k for k in range(len(self.b_bytes)) if not (
            self.pieces.is_byte(k) or self.pieces.is_control(k) or self.pieces.is_unknown(k))}
        self.same = np.array([same.get(one, -1) for one in self.a_bytes])
        self.same_of = self.same.tolist()

    def _forget(self) -> None:
        super()._forget()
        self.texts: list[bytes] = []
        self.counts = array("q")  # for each word COUNTS, and whether B changes its bytes
        self.link_ends, self.links = array("q", [0]), array("i")
        self.pair_numbers: dict[int, int] = {}
        self.pairs = array("q")  # A's id, shifted by 32 bits, and B's id

    def _pieces(self, run: spans.Run) -> spans.Spans:
        return pieces_of(run, [], at_marks=False)

    def _ids_of_words(self, words: list[str]) -> list[list[int]]:
        # A line feed is never merged, so what follows it is encoded as in the midst of a text.
        of_pieces = self.pieces.encode(["\n" + word for word in words], num_threads=1)
        return [[self._learn_word(word, self._word_ids(word), ids[2:])] for word, ids in zip(words, of_pieces)]

    def _learn_word(self, word: str, a_ids: list[int], b_ids: list[int]) -> int:
        """Align a new word and return its number."""
        links, changed = [], False
        if len(a_ids) == len(b_ids) == 1 and self.same_of[a_ids[0]] == b_ids[0]:
            links, groups, text = [(a_ids[0], b_ids[0])], 1, f"{a_ids[0]}|{b_ids[0]}"
        elif b"".join([self.b_bytes[b] for b in b_ids]) != word.encode():
            groups, text, changed = 0, "", True
        else:
            links, groups, text = self._align(a_ids, b_ids)
        self.texts.append(text.encode())
        self.counts.extend((len(a_ids), len(b_ids), groups, len(links), changed))
        for a, b in links:
            code = a << 32 | b
            if code not in self.pair_numbers:
                self.pair_numbers[code] = len(self.pairs)
                self.pairs.append(code)
            self.links.append(self.pair_numbers[code])
        self.link_ends.append(len(self.links))
        return len(self.texts) - 1

    def _align(self, a_ids: list[int], b_ids: list[int]) -> tuple[list[tuple[int, int]], int, str]:
        """All pairs of tokens that overlap, the number of groups, and the groups as text."""
        links, groups = [], []
        i = j = first_a = first_b = 0
        a_end, b_end = len(self.a_bytes[a_ids[0]]), len(self.b_bytes[b_ids[0]])
        while True:
            links.append((a_ids[i], b_ids[j]))
            a_done, b_done = a_end <= b_end, b_end <= a_end
            i, j = i + a_done, j + b_done
            if a_done and b_done:
                groups.append(f"{','.join(map(str, a_ids[first_a:i]))}|{','.join(map(str, b_ids[first_b:j]))}")
                first_a, first_b = i, j
                if i == len(a_ids):
                    return links, len(groups), ";".join(groups)
            if a_done:
                a_end += len(self.a_bytes[a_ids[i]])
            if b_done:
                b_end += len(self.b_bytes[b_ids[j]])


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(values)])
    return np.diff(sums[bounds])


def _times(rows: np.ndarray, values: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Distinct pairs of row and value in order, and how often each occurs."""
    keys = rows << 32 | values
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    if times is None:
        total = np.diff(np.append(starts, len(keys)))
    else:
        total = np.add.reduceat(times[order], starts) if len(starts) else times
    return keys[starts] >> 32, keys[starts] & 0xFFFFFFFF, total


def _align_run(aligner: Aligner, run: spans.Run) -> list[pa.Array]:
    """The columns of ALIGNED behind doc_id, for texts with a space put before each."""
    words, bounds = aligner.encode(run)
    counts = np.frombuffer(aligner.counts, dtype=np.int64).reshape(-1, len(COUNTS) + 1)[words]
    rows = np.repeat(np.arange(run.rows), np.diff(bounds))
    usable = (np.diff(run.bounds) > 1) & (_sums(counts[:, -1], bounds) == 0)
    columns = [pa.array(_sums(counts[:, k], bounds) * usable) for k in range(len(COUNTS))]
    texts = list(map(aligner.texts.__getitem__, words.tolist()))
    columns.append(pa.array([
        hashlib.sha256(b";".join(texts[a:b])).hexdigest() if good else ""
        for a, b, good in zip(bounds[:-1].tolist(), bounds[1:].tolist(), usable.tolist())]))

    kept = usable[rows]
    rows, words, times = _times(rows[kept], words[kept].astype(np.int64))
    link_ends = np.frombuffer(aligner.link_ends, dtype=np.int64)
    sizes = link_ends[words + 1] - link_ends[words]
    places = np.arange(sizes.sum()) + np.repeat(link_ends[words] - (np.cumsum(sizes) - sizes), sizes)
    links = np.frombuffer(aligner.links, dtype=np.int32)[places].astype(np.int64)
    rows, pairs, times = _times(np.repeat(rows, sizes), links, np.repeat(times, sizes))
    codes = np.frombuffer(aligner.pairs, dtype=np.int64)[pairs]
    same = aligner.same[codes >> 32] == codes & 0xFFFFFFFF
    for chosen, values in ((same, (codes >> 32).astype(np.int32)), (~same, codes)):
        ends = pa.array(np.searchsorted(rows[chosen], np.arange(run.rows + 1)).astype(np.int32))
        columns += [pa.ListArray.from_arrays(ends, pa.array(values[chosen])),
                    pa.ListArray.from_arrays(ends, pa.array(times[chosen].astype(np.int32)))]
    return columns


_aligners: dict[tuple[str, str], Aligner] = {}


def aligned_documents(documents: DataFrame, path: str, piece_path: str) -> DataFrame:
    """Each document's counts and groups, and its distinct linked pairs with their occurrences.

    ``same`` has A's ids that are linked with B's id of the same bytes, ``pairs`` all other pairs.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (path, piece_path) not in _aligners:
            _aligners[path, piece_path] = Aligner(path, piece_path)
        row, names = TaskContext.get().partitionId() << 40, [part.split()[0] for part in ALIGNED.split(", ")]
        for batch in batches:
            texts = pc.fill_null(batch["text"].cast(pa.large_string()), "")
            space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
            for run in spans.runs(pc.binary_join_element_wise(space, texts, nothing)):
                columns = _align_run(_aligners[path, piece_path], run)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + np.arange(run.rows)), batch["doc_id"].slice(run.first, run.rows), *columns],
                    names=names)
                row += run.rows

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, ALIGNED)


def count_same(aligned: DataFrame) -> DataFrame:
    """a and documents: how many documents link A's id with B's id of the same bytes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            found = np.bincount(batch["same"].flatten().to_numpy(), minlength=len(total))
            found[:len(total)] += total
            total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], names=["a", "documents"])

    return (aligned.select("same").mapInArrow(count, "a long, documents long")
            .groupBy("a").agg(F.sum("documents").alias("documents")))


def _scorer(same: np.ndarray, best: np.ndarray, pairs: np.ndarray, documents: np.ndarray):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over the pairs that tasks know; the others are left for the join."""
        for batch in batches:
            rows = np.arange(len(batch))
            ids, times = batch["same"].flatten().to_numpy(), batch["same_times"].flatten().to_numpy()
            holder = np.repeat(rows, batch["same"].value_lengths().to_numpy())
            codes, other = batch["pairs"].flatten().to_numpy(), batch["pair_times"].flatten().to_numpy()
            at = np.minimum(np.searchsorted(pairs, codes), len(pairs) - 1)
            known = pairs[at] == codes
            found, a = documents[at[known]], codes[known] >> 32
            holder = np.concatenate([holder, np.repeat(rows, batch["pairs"].value_lengths().to_numpy())[known]])
            count = np.concatenate([same[ids], found])
            highest = np.concatenate([same[ids] == best[ids], found == best[a]])
            times = np.concatenate([times, other[known]]).astype(np.int64)
            order = np.argsort(holder, kind="stable")
            bounds = np.searchsorted(holder[order], np.arange(len(batch) + 1))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(_sums((times * highest)[order], bounds)),
                 pa.array(_sums((times * count)[order], bounds))], names=["row", "n_best", "count_sum"])

    return score


def token_alignment(documents: DataFrame, tokenizer: str | None = None, pieces: str | None = None) -> DataFrame:
    """How two tokenizers cut each document, and how usual its links between their ids are.

    ``tokenizer`` is the file of a byte-level BPE (A), ``pieces`` that of a sentence-piece BPE (B). Both
    encode the text with a space before it; special tokens' strings are ordinary text. Returns doc_id,
    n_a and n_b (tokens), n_groups (pieces between places where both cut), n_links (pairs of tokens
    that overlap), n_best (links that no other link of the same id of A beats in documents, ties included),
    count_sum (over links, the documents that link the same ids) and groups_sha256 (of all groups as
    text). A null or empty text, and one whose bytes B changes, has no tokens: zeros and ''. Rows with
    equal doc_id count each; an empty table gives no rows.
    """
    spark, folder = documents.sparkSession, new_run_folder(documents.sparkSession, "token_alignment")
    aligned = write_and_read(aligned_documents(
        documents, tokenizer or default_tokenizer(), pieces or default_tokenizer(PIECE_TOKENIZER_FILE)),
        f"{folder}/aligned")
    same = write_and_read(count_same(aligned), f"{folder}/same")
    others = write_and_read(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair")
                            .agg(F.count("*").alias("documents")), f"{folder}/pairs")
    a = F.shiftright("pair", 32).alias("a")
    best = write_and_read(same.union(others.select(a, "documents")).groupBy("a")
                          .agg(F.max("documents").alias("best")), f"{folder}/best")

    def vector(table: DataFrame) -> np.ndarray:
        """A column over A's vocabulary as an array."""
        ids, values = (column.to_numpy() for column in table.toArrow().columns)
        out = np.zeros(max(1, int(ids.max(initial=0)) + 1), dtype=np.int64)
        out[ids] = values
        return out

    total = others.agg(F.coalesce(F.sum("documents"), F.lit(0))).first()[0]
    frequent = F.col("documents") * FREQUENT_PAIRS > total
    known = others.where(frequent).orderBy("pair").toArrow()
    highest = vector(best)
    counts = vector(same)
    counts = np.pad(counts, (0, len(highest) - len(counts)))
    codes = np.append(known["pair"].to_numpy(), np.iinfo(np.int64).max)
    score = _scorer(counts, highest, codes, np.append(known["documents"].to_numpy(), 0))
    sums = aligned.select("row", "same", "same_times", "pairs", "pair_times").mapInArrow(
        score, "row long, n_best long, count_sum long")
    rare = (others.where(~frequent).withColumn("a", a).join(F.broadcast(best), "a")
            .select("pair", "documents", (F.col("documents") == F.col("best")).cast("long").alias("is_best")))
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "pair_times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.pair_times").alias("times"))
    if len(known):
        links = links.join(F.broadcast(spark.createDataFrame(known.select(["pair"]))), "pair", "left_anti")
    sums = sums.union(links.join(rare, "pair").groupBy("row").agg(
        F.sum(F.col("times") * F.col("is_best")), F.sum(F.col("times") * F.col("documents"))))
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.join(sums, "row").select("doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256")
