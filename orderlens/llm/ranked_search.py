"""Find the documents that match given items best, by a weighted sum over shared terms.

Documents keep only the terms that some item has. Blocks of documents meet all items: each block
becomes a tree in which documents whose most frequent terms are equal share a path. A node knows, for
every term below it, the highest frequency in a document, and the least length factor of its documents;
together they bound the score of any document below. Each item goes down the tree depth first, best
branch first, and skips branches that can't reach its best documents so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm import spans
from orderlens.storage import new_run_folder, write_and_read

TOP = 50

# Hash buckets of the items' terms that tasks are told, whatever the number of items.
BUCKET_BITS = 20

# Terms of documents that one tree holds, and terms of items that meet it at a time, both about.
TREE_TERMS = 2_000_000
ITEM_TERMS = 200_000

# Documents below a node that is not divided further.
LEAF = 32


def _terms(run: spans.Run, wanted: np.ndarray | None) -> tuple[np.ndarray, ...]:
    """Per row the number of terms, then row, hash and frequency of each distinct ``wanted`` term."""
    words = spans.words(run, spans.PUNCTUATION)
    hashes, rows = words.hashes(lower=True), words.rows
    if wanted is not None:
        kept = wanted[hashes >> np.uint64(64 - BUCKET_BITS)]
        hashes, rows = hashes[kept], rows[kept]
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    first = np.ones(len(rows), dtype=bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    at = np.flatnonzero(first)
    return words.counts, rows[at], hashes[at].view(np.int64), np.diff(np.append(at, len(rows)))


def item_terms(items: DataFrame) -> DataFrame:
    """item_id and the hash of each distinct term of its texts."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in spans.runs(batch["text"]):
                _, rows, hashes, _ = _terms(run, None)
                ids = batch["item_id"].slice(run.first, run.rows)
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), pa.array(hashes)],
                                                 names=["item_id", "term"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(split, f"item_id {kind}, term long").distinct()


def term_vectors(documents: DataFrame, wanted: np.ndarray) -> DataFrame:
    """doc_id, n_terms, and the ``wanted`` terms of each document with their frequencies.

    ``wanted`` tells for each hash bucket whether an item has a term in it, so a few terms of no item
    stay.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in spans.runs(batch["text"]):
                counts, rows, hashes, frequencies = _terms(run, wanted)
                bounds = pa.array(np.searchsorted(rows, np.arange(run.rows + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(run.first, run.rows), pa.array(counts),
                    pa.ListArray.from_arrays(bounds, pa.array(hashes)),
                    pa.ListArray.from_arrays(bounds, pa.array(frequencies)),
                ], names=["doc_id", "n_terms", "terms", "frequencies"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(split, "doc_id long, n_terms long, terms array<long>, frequencies array<long>"))


def strength(frequency: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term's weight is multiplied with: more for a frequent term, less in a long document."""
    return 1_000_000_000 * frequency // (1000 * frequency + 20 * length)


@dataclass
class Node:
    """Neighbouring documents ``first`` to ``last`` of the tree's order, and the nodes below."""

    first: int
    last: int
    below: list[int]


class TermTree:
    """Documents by their terms, the most frequent first, with bounds for every branch.

    ``terms`` are numbered by falling frequency; ``bounds`` says where each document's begin.
    """

    def __init__(self, doc_ids: np.ndarray, lengths: np.ndarray, terms: np.ndarray,
                 frequencies: np.ndarray, bounds: np.ndarray) -> None:
        order = np.lexsort((terms, np.repeat(np.arange(len(doc_ids)), np.diff(bounds))))
        terms, frequencies = terms[order], frequencies[order]
        path = terms.astype(">u4").tobytes()
        paths = [path[4 * a:4 * b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        documents = np.array(sorted(range(len(paths)), key=paths.__getitem__), dtype=np.int64)
        sizes = np.diff(bounds)[documents]
        self.bounds = np.concatenate([[0], np.cumsum(sizes)])
        places = np.arange(self.bounds[-1]) + np.repeat(bounds[documents] - self.bounds[:-1], sizes)
        self.doc_ids, self.lengths = doc_ids[documents], lengths[documents]
        self.terms, self.frequencies = terms[places], frequencies[places]
        self.strengths = strength(self.frequencies, np.repeat(self.lengths, sizes))
        self.nodes: list[Node] = []
        self._grow(self._shared())
        self._bound()

    def _shared(self) -> np.ndarray:
        """How many terms each document's path has in common with the one before it."""
        shared = np.zeros(len(self.doc_ids), dtype=np.int64)
        edges = self.bounds.tolist()
        for k in range(1, len(shared)):
            size = min(edges[k] - edges[k - 1], edges[k + 1] - edges[k])
            differ = self.terms[edges[k - 1]:edges[k - 1] + size] != self.terms[edges[k]:edges[k] + size]
            shared[k] = differ.argmax() if differ.any() else size
        return shared

    def _grow(self, shared: np.ndarray) -> None:
        """Divide documents where their common path ends; small neighbouring branches stay together."""
        self.nodes.append(Node(0, len(shared), []))
        for node in self.nodes:  # grows while it is read
            if node.last - node.first <= LEAF:
                continue
            inner = shared[node.first + 1:node.last]
            edges = [node.first, *(np.flatnonzero(inner == inner.min()) + node.first + 1).tolist(), node.last]
            start = edges[0]
            for before, edge in zip(edges[1:-1], edges[2:]):
                if edge - start > LEAF:
                    node.below.append(len(self.nodes))
                    self.nodes.append(Node(start, before, []))
                    start = before
            node.below.append(len(self.nodes))
            self.nodes.append(Node(start, node.last, []))

    def _bound(self) -> None:
        """For each term, the nodes with it and the most that it can give there, by term."""
        terms: list[np.ndarray] = [np.zeros(0)] * len(self.nodes)
        highest: list[np.ndarray] = [np.zeros(0)] * len(self.nodes)
        for k in range(len(self.nodes) - 1, -1, -1):
            node = self.nodes[k]
            own = slice(self.bounds[node.first], self.bounds[node.last])
            all_terms = np.concatenate([terms[b] for b in node.below]) if node.below else self.terms[own]
            all_highest = np.concatenate([highest[b] for b in node.below]) if node.below else self.frequencies[own]
            order = np.argsort(all_terms, kind="stable")
            all_terms = all_terms[order]
            starts = np.flatnonzero(np.diff(all_terms, prepend=-1))
            terms[k] = all_terms[starts]
            highest[k] = np.maximum.reduceat(all_highest[order], starts) if len(starts) else all_highest
        least = np.array([self.lengths[node.first:node.last].min() for node in self.nodes])
        sizes = [len(one) for one in terms]
        node_of = np.repeat(np.arange(len(sizes)), sizes)
        limits = strength(np.concatenate(highest), least[node_of])
        all_terms = np.concatenate(terms)
        order = np.argsort(all_terms, kind="stable")
        self.node_of, self.limits = node_of[order], limits[order]
        self.by_term = np.searchsorted(all_terms[order], np.arange(all_terms.max() + 2))

    def best(self, terms: np.ndarray, weights: np.ndarray, weight_of: np.ndarray, top: int) -> np.ndarray:
        """Documents and scores of the ``top`` best matches, equal scores by document.

        ``weight_of`` is all zeros, one per term number, and is left so.
        """
        known = terms < len(self.by_term) - 1
        terms, weights = terms[known], weights[known]
        most = np.zeros(len(self.nodes), dtype=np.int64)
        for term, weight in zip(terms.tolist(), weights.tolist()):
            has = slice(self.by_term[term], self.by_term[term + 1])
            most[self.node_of[has]] += weight * self.limits[has]
        weight_of[terms] = weights
        found, enough, open_nodes = np.zeros((2, 0), dtype=np.int64), 1, [0]
        while open_nodes:
            number = open_nodes.pop()
            node = self.nodes[number]
            if most[number] < enough:
                continue
            if node.below:
                open_nodes += sorted((b for b in node.below if most[b] >= enough), key=most.__getitem__)
                continue
            start, end = self.bounds[node.first], self.bounds[node.last]
            gains = weight_of[self.terms[start:end]] * self.strengths[start:end]
            scores = np.add.reduceat(gains, self.bounds[node.first:node.last] - start)
            good = np.flatnonzero(scores >= enough)
            if len(good):
                found = np.concatenate(
                    [found, np.stack([self.doc_ids[node.first + good], scores[good]])], axis=1)
                found = found[:, np.lexsort((found[0], -found[1]))[:top]]
                if found.shape[1] == top:
                    enough = int(found[1, -1])
        weight_of[terms] = 0
        return found


def _search(top: int, result: pa.Schema):
    def search(documents: pa.Table, items: pa.Table) -> pa.Table:
        """The best documents of one block for each of some items."""
        items = items.combine_chunks()
        item_bounds = np.concatenate([[0], np.cumsum(items["terms"].combine_chunks().value_lengths().to_numpy())])
        of_items = items["terms"].combine_chunks().flatten()
        hashes, holders, weights = (of_items.field(k).to_numpy() for k in range(3))
        vocabulary, first = np.unique(hashes, return_index=True)
        number = np.empty(len(vocabulary), dtype=np.int64)
        number[np.lexsort((vocabulary, -holders[first]))] = np.arange(len(vocabulary))

        lists = documents["terms"].combine_chunks()
        of_documents = lists.flatten().to_numpy()
        at = np.minimum(np.searchsorted(vocabulary, of_documents), len(vocabulary) - 1)
        kept = vocabulary[at] == of_documents if len(vocabulary) else np.zeros(len(at), dtype=bool)
        rows = np.repeat(np.arange(len(documents)), lists.value_lengths().to_numpy())[kept]
        matching, sizes = np.unique(rows, return_counts=True)
        if not len(matching):
            return result.empty_table()
        tree = TermTree(
            documents["doc_id"].to_numpy()[matching], documents["length"].to_numpy()[matching],
            number[at[kept]], documents["frequencies"].combine_chunks().flatten().to_numpy()[kept],
            np.concatenate([[0], np.cumsum(sizes)]))
        numbers, weight_of = number[np.searchsorted(vocabulary, hashes)], np.zeros(len(vocabulary), dtype=np.int64)
        found = [tree.best(numbers[a:b], weights[a:b], weight_of, top)
                 for a, b in zip(item_bounds[:-1].tolist(), item_bounds[1:].tolist())]
        doc_ids, scores = np.concatenate(found, axis=1)
        item = np.repeat(np.arange(len(found)), [one.shape[1] for one in found])
        return pa.table([items["item_id"].take(pa.array(item)), pa.array(doc_ids), pa.array(scores)],
                        schema=result)

    return search


def best_documents(documents: DataFrame, items: DataFrame, *, top: int = TOP) -> DataFrame:
    """The ``top`` documents that match each item best: item_id, rank (from 1), doc_id and score.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, A-Z read as a-z. A term counts
    once per item; it weighs more the fewer documents hold it, gives more the more often a document
    holds it, and less in documents longer than the mean. Equal scores are ranked by doc_id. Null texts
    have no terms; rows of equal item_id are one item; documents without a doc_id count for the
    statistics only. Items that share no term with any document, and empty tables, give no rows.
    """
    spark, folder = documents.sparkSession, new_run_folder(documents.sparkSession, "ranked_search")
    of_items = write_and_read(item_terms(items.where("item_id is not null")), f"{folder}/item_terms")
    wanted = np.zeros(1 << BUCKET_BITS, dtype=bool)
    buckets = of_items.select(F.shiftrightunsigned("term", 64 - BUCKET_BITS).alias("bucket")).distinct()
    wanted[buckets.toArrow()["bucket"].to_numpy()] = True
    vectors = write_and_read(term_vectors(documents, wanted), f"{folder}/vectors")
    texts, total, kept = vectors.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0)),
                                     F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()
    holders = vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("holders"))
    weight = F.floor(1000 * F.log((2.0 * texts + 2) / (2 * F.col("holders") + 1)))
    weighted = write_and_read(
        of_items.join(holders, "term").groupBy("item_id")
        .agg(F.collect_list(F.struct("term", "holders", weight.alias("weight"))).alias("terms")),
        f"{folder}/weighted")

    blocks = -(-kept // TREE_TERMS) or 1
    parts = -(-of_items.count() // ITEM_TERMS) or 1
    every_block, every_part = (F.explode(F.expr(f"sequence(0L, {n - 1}L)")) for n in (blocks, parts))
    left = (vectors.where("doc_id is not null and size(terms) > 0")
            .select("doc_id", F.expr(f"50 + (50 * n_terms * {texts}L) div {total or 1}L").alias("length"),
                    "terms", "frequencies", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"),
                    every_part.alias("part")))
    right = weighted.select(
        "item_id", "terms", every_block.alias("block"),
        F.pmod(F.xxhash64("item_id"), F.lit(parts)).alias("part"))
    schema = weighted.select("item_id", F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    arrow = spark.createDataFrame([], schema.schema).toArrow().schema
    found = (left.groupBy("block", "part").cogroup(right.groupBy("block", "part"))
             .applyInArrow(_search(top, arrow), schema.schema))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))
