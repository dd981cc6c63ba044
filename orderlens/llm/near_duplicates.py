"""Near-duplicate groups: documents whose word-shingle sets are similar, linked transitively.

Each distinct shingle set gets a SetSketch: per register, the smallest of the set's hash values read
as an exponential variable, kept as a truncated power of a base close to one. Sketches of parts
merge by taking extremes, and similar sets agree in many registers. Bands of registers bring
candidates together. Inside a group of candidates, a joint likelihood over two sketches and the two
set sizes discards pairs that are far apart, and the rest is confirmed on the full sets.

Work stays linear where copies abound: equal sets are one row from the start, a band value links
its documents to one of them instead of to each other, and a group larger than one task should hold
is cut into chunks, of which every two meet in a task of their own.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm import spans
from orderlens.llm.components import connected_components
from orderlens.storage import new_run_folder, write_and_read

BASE = 1.001
BANDS = 32
BAND_REGISTERS = 4

# What one task holds of a group of candidates: shingles and documents per chunk.
CHUNK_SHINGLES = 250_000
CHUNK_DOCUMENTS = 1_000

# Pairs whose estimated similarity lies this far below the threshold are not confirmed on their
# sets; with 128 registers the estimate's standard deviation is below 0.05.
ESTIMATE_MARGIN = 0.25

_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(
    1, 1 << 63, BANDS * BAND_REGISTERS, dtype=np.uint64) | np.uint64(1)


def sketches(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """SetSketch registers of the sets ``values[bounds[i]:bounds[i + 1]]``; empty sets get zeros."""
    registers = np.zeros((len(bounds) - 1, len(_FACTORS)), dtype=np.uint16)
    full = np.flatnonzero(np.diff(bounds))
    if not len(full):
        return registers
    starts = bounds[full]
    least = np.empty((len(full), len(_FACTORS)))
    spread = spans.mix(values)
    for k, factor in enumerate(_FACTORS):
        least[:, k] = np.minimum.reduceat(spread * factor, starts)
    exponential = -np.log1p(-(least + 1.0) / 2.0 ** 64 * (1 - 2.0 ** -52))
    levels = np.floor(1 - np.log(exponential) / np.log(BASE))
    registers[full] = np.clip(levels + 5000, 1, 65535).astype(np.uint16)
    return registers


def likely_similar(one: np.ndarray, one_size: int, many: np.ndarray, sizes: np.ndarray,
                   least: float) -> np.ndarray:
    """Whether the maximum-likelihood similarity of a sketch to each of ``many`` reaches ``least``.

    The likelihood of the counts of larger, smaller and equal registers is concave in the
    similarity, so its maximum lies at or above ``least`` where its slope there is not negative.
    """
    u = one_size / (one_size + sizes)
    v = 1 - u
    step = (BASE - 1) / BASE

    def chance(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inner = 1 - x * step
        return -np.log(inner) / np.log(BASE), step / inner / np.log(BASE)

    possible = (u > v * least) & (v > u * least)
    larger, larger_slope = chance(np.where(possible, u - v * least, 0.5))
    smaller, smaller_slope = chance(np.where(possible, v - u * least, 0.5))
    n_larger = (one > many).sum(axis=1)
    n_smaller = (one < many).sum(axis=1)
    n_equal = many.shape[1] - n_larger - n_smaller
    fall_larger, fall_smaller = v * larger_slope, u * smaller_slope
    slope = (n_equal * (fall_larger + fall_smaller) / np.maximum(1 - larger - smaller, 1e-9)
             - n_larger * fall_larger / larger - n_smaller * fall_smaller / smaller)
    return possible & (slope >= 0)


def _signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in spans.runs(batch["text"]):
            found = spans.words(run)
            values, bounds = spans.shingle_sets(found, found.hashes(lower=True), size)
            counts = np.diff(bounds)
            registers = sketches(values, bounds).reshape(run.rows, BANDS, BAND_REGISTERS)
            keys = np.arange(BANDS, dtype=np.uint64) * np.ones((run.rows, 1), dtype=np.uint64)
            for k in range(BAND_REGISTERS):
                keys = spans.mix(keys * np.uint64(65_537) + registers[:, :, k])
            sums = np.zeros((2, len(values) + 1), dtype=np.uint64)
            np.cumsum(spans.mix(values), out=sums[0, 1:])
            np.cumsum(spans.mix(values ^ np.uint64(0x5555555555555555)), out=sums[1, 1:])
            digests = sums[:, bounds[1:]] - sums[:, bounds[:-1]]
            full = counts > 0
            offsets = np.concatenate([[0], np.cumsum(full * BANDS)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].slice(run.first, run.rows),
                pa.array(counts.astype(np.int64)),
                pa.array(digests[0].view(np.int64)), pa.array(digests[1].view(np.int64)),
                pa.ListArray.from_arrays(offsets, keys[full].ravel().view(np.int64)),
            ], names=["doc_id", "n_shingles", "digest_a", "digest_b", "bands"])


def _confirmed_links(group: pa.Table, size: int, percent: int) -> pa.Table:
    """Links that connect the documents of ``group`` exactly as all their similar pairs do.

    Documents are reached from one another; each one reached is compared only with those that
    nothing has reached yet, so the links form a forest.
    """
    ids = group["doc_id"].to_numpy()
    parts, lengths = [], []
    for run in spans.runs(group["text"]):
        found = spans.words(run)
        values, bounds = spans.shingle_sets(found, found.hashes(lower=True), size)
        parts.append(values)
        lengths.append(np.diff(bounds))
    values, counts = np.concatenate(parts), np.concatenate(lengths)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    registers = sketches(values, bounds)
    waiting = np.argsort(ids, kind="stable")
    links: list[tuple[np.ndarray, np.ndarray]] = []
    reached: list[int] = []
    while len(waiting):
        if not reached:
            reached.append(int(waiting[0]))
            waiting = waiting[1:]
        doc = reached.pop()
        near = waiting[likely_similar(registers[doc], int(counts[doc]), registers[waiting],
                                      counts[waiting], percent / 100 - ESTIMATE_MARGIN)]
        if not len(near):
            continue
        own = values[bounds[doc]:bounds[doc + 1]]
        sizes = counts[near]
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        at = np.arange(sizes.sum()) + np.repeat(bounds[near] - starts, sizes)
        theirs = values[at]
        shared = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
        common = np.add.reduceat(shared.astype(np.int64), starts)
        linked = near[100 * common >= percent * (len(own) + sizes - common)]
        if len(linked):
            links.append((ids[linked], np.full(len(linked), ids[doc])))
            reached.extend(linked.tolist())
            waiting = waiting[~np.isin(waiting, linked)]
    a, b = (np.concatenate(x) for x in zip(*links)) if links else (ids[:0], ids[:0])
    return pa.table({"a": a, "b": b})


def near_duplicate_groups(documents: DataFrame, *, shingle_words: int = 4,
                          similarity_percent: int = 80) -> DataFrame:
    """One row per document with its group of near duplicates.

    Words are the longest pieces without ASCII white space, with A-Z lower-cased. A document's set
    holds its distinct shingles of ``shingle_words`` words; with fewer words, the whole sequence is
    its only shingle. Two documents are linked when the intersection of their sets is at least
    ``similarity_percent`` percent of the union, and a group is everything reachable over links.

    Returns doc_id, n_shingles, component_id (the smallest doc_id of the group) and kept (whether
    the document is that one). A null or wordless text has an empty set and is alone in its group.
    Other columns are ignored; an empty table gives no rows. ``doc_id`` must be unique.
    """
    spark = documents.sparkSession
    folder = new_run_folder(spark, "near_duplicates")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = write_and_read(texts.mapInArrow(
        functools.partial(_signatures, size=shingle_words),
        "doc_id long, n_shingles long, digest_a long, digest_b long, bands array<long>"),
        f"{folder}/signatures")

    # One document stands for all that have the same set.
    filled = signed.where("n_shingles > 0")
    sets = filled.groupBy("digest_a", "digest_b").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("bands").alias("bands"))
    sets = write_and_read(sets, f"{folder}/sets")

    banded = sets.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("b"), F.count("*").alias("n"))
    candidates = (banded.join(shared.where("n > 1"), "band")
                  .select(F.col("doc_id").alias("a"), "b").where("a != b").distinct())
    members = connected_components(candidates, f"{folder}/candidates")

    # Every two chunks of a group meet in one task, so all its pairs are covered.
    members = members.join(sets.select("doc_id", "n_shingles"), "doc_id")
    chunks = members.groupBy("component_id").agg(F.ceil(F.greatest(
        F.sum("n_shingles") / CHUNK_SHINGLES, F.count("*") / CHUNK_DOCUMENTS)).alias("chunks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("chunks"))
    other = F.explode(F.expr("sequence(0L, greatest(chunks - 2, 0L))"))
    meetings = (members.join(chunks, "component_id")
                .select("doc_id", "component_id", "chunks", own.alias("own"), other.alias("other"))
                .withColumn("other", F.expr("if(chunks = 1, 0L, if(other < own, other, other + 1))"))
                .select("doc_id", "component_id", F.least("own", "other").alias("one"),
                        F.greatest("own", "other").alias("two")))

    def confirm(group: pa.Table) -> pa.Table:
        return _confirmed_links(group, shingle_words, similarity_percent)

    links = (texts.join(meetings, "doc_id").groupBy("component_id", "one", "two")
             .applyInArrow(confirm, "a long, b long"))
    groups = connected_components(write_and_read(links, f"{folder}/links"), f"{folder}/groups")

    grouped = (sets.select("digest_a", "digest_b", "doc_id").join(groups, "doc_id")
               .select("digest_a", "digest_b", "component_id"))
    alike = sets.select("digest_a", "digest_b", F.col("doc_id").alias("least"))
    classes = alike.join(grouped, ["digest_a", "digest_b"], "left").select(
        "digest_a", "digest_b", F.coalesce("component_id", "least").alias("component_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (signed.drop("bands").join(classes, ["digest_a", "digest_b"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))

