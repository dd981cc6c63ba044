"""Remove runs of several lines that already occur earlier in the corpus.

Every two neighbouring lines that are not blank are one chunk, so chunks overlap and each repeated run
of lines consists of repeated chunks, wherever it begins and ends and whatever surrounds it. Repeated
chunks that overlap form a run, and a run of few words stays: short lines meet by chance. Only DataFrame
functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.narrowing import keep_likely_matches
from orderlens.storage import new_run_folder, write_and_read

# Words that a run of repeated lines must have to be removed.
LEAST_WORDS = 20


def _words(text: Column) -> Column:
    return F.size(F.array_remove(F.split(text, r"\s+"), ""))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, also where ``use`` reads it inside a loop."""
    return F.transform(F.array(value), use)[0]


def _chunks(text: Column) -> Column:
    """The chunks of a text as an array of structs: first line, last line, and text with the blank lines between."""
    def cut(lines: Column) -> Column:
        filled = F.filter(F.transform(lines, lambda line, i: F.when(line.rlike(r"\S"), i)),
                          lambda i: i.isNotNull())
        return _with(filled, lambda at: F.transform(F.slice(at, 2, F.size(at)), lambda last, i: F.struct(
            F.get(at, i).alias("first"), last.alias("last"),
            F.array_join(F.slice(lines, F.get(at, i) + 1, last - F.get(at, i) + 1), "\n").alias("text"))))

    return _with(F.split(text, "\n", -1), cut)


def _without(text: Column, removed: Column) -> Column:
    """The text without the ``removed`` runs, which are sorted."""
    def keep(lines: Column) -> Column:
        def before(chunk: Column, i: Column) -> Column:
            start = F.coalesce(F.get(removed, i - 1)["last"] + 1, F.lit(0))
            return F.slice(lines, start + 1, F.greatest(chunk["first"] - start, F.lit(0)))

        rest = F.slice(lines, F.element_at(removed, -1)["last"] + 2, F.size(lines))
        return F.array_join(F.concat(F.flatten(F.transform(removed, before)), rest), "\n")

    return _with(F.split(text, "\n", -1), keep)


def _long_runs(repeated: DataFrame, least_words: int) -> DataFrame:
    """doc_id and its runs (``first`` to ``last`` line) of overlapping ``repeated`` chunks, sorted."""
    in_order = Window.partitionBy("doc_id").orderBy("first")
    apart = F.coalesce((F.lag("last").over(in_order) < F.col("first")).cast("int"), F.lit(0))
    runs = (repeated.select("doc_id", "first", "last", _words(F.substring_index("text", "\n", 1)).alias("head"),
                            _words(F.substring_index("text", "\n", -1)).alias("tail"), apart.alias("apart"))
            .withColumn("run", F.sum("apart").over(in_order)).groupBy("doc_id", "run")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"),
                 (F.min_by("head", "first") + F.sum("tail")).alias("words")))
    return (runs.where(F.col("words") >= least_words).groupBy("doc_id")
            .agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("removed")))


def remove_repeated_chunks(documents: DataFrame, *, least_words: int = LEAST_WORDS) -> DataFrame:
    """All documents, without the runs of two or more lines that occur earlier.

    Two neighbouring lines are repeated when they occur together earlier: in a document of smaller doc_id,
    or further up in the same text. Blank lines are no neighbours; those between two such lines must be
    equal too and go with them. Places are compared byte by byte. Repeated neighbours that follow each
    other form a run, which goes if it has ``least_words`` words or more. The first place of every line
    stays. The columns are those of ``documents``, in the same order, and only ``text`` changes: the
    remaining lines are joined by line feeds, so a text of nothing but repeats becomes empty. Null and
    empty texts stay as they are. ``doc_id`` must be unique; other columns may have any names.
    """
    folder = new_run_folder(documents.sparkSession, "line_chunks")
    chunks = (documents.select("doc_id", F.explode(_chunks(F.col("text"))).alias("chunk"))
              .select("doc_id", "chunk.first", "chunk.last", F.xxhash64("chunk.text").alias("hash"), "chunk.text"))
    repeated = write_and_read(
        chunks.groupBy("hash").agg(F.min(F.struct("doc_id", "first")).alias("earliest"), F.count("*").alias("n"))
        .where("n > 1").select("hash", "earliest"), f"{folder}/repeated")

    # Texts are shuffled only for chunks that may be repeated.
    placed = keep_likely_matches(chunks, F.col("hash"), repeated, "hash").join(repeated, "hash")
    placed = write_and_read(placed.withColumn("is_earliest", F.struct("doc_id", "first") == F.col("earliest"))
                            .drop("earliest"), f"{folder}/placed")
    earliest = placed.where("is_earliest").select("hash", F.col("text").alias("earliest_text"))
    equal = placed.where("not is_earliest").join(earliest, "hash").where("text = earliest_text")
    removed = write_and_read(_long_runs(equal, least_words), f"{folder}/removed")

    # Only documents that may lose lines are shuffled; the others pass as they are.
    rows = documents.select(F.struct("*").alias("row"))
    doc_id = F.col("row.doc_id")
    changed = keep_likely_matches(rows, doc_id, removed, "doc_id").join(
        removed.withColumnRenamed("doc_id", "removed_from"), doc_id == F.col("removed_from"), "left")
    untouched = keep_likely_matches(rows, doc_id, removed, "doc_id", others=True)
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(
        _without(F.col("row.text"), F.col("removed")))
    return (changed.select(*(text.alias(name) if name == "text" else F.col("row")[name].alias(name)
                             for name in documents.columns))
            .union(untouched.select("row.*")))
