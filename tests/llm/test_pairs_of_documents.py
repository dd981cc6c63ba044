"""Near duplicates, repeated passages, repeated line chunks and benchmark items."""

import random

import brute_force
import numpy as np
import pytest

from orderlens.llm import contamination, line_chunks, near_duplicates, repeated_passages
from orderlens.llm.components import connected_components
from orderlens.storage import new_run_folder


@pytest.mark.parametrize("chunk", [1_000, 7])
def test_near_duplicates_match_all_pairs(documents, corpus, monkeypatch, chunk):
    monkeypatch.setattr(near_duplicates, "CHUNK_DOCUMENTS", chunk)
    rows = near_duplicates.near_duplicate_groups(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force.near_duplicates(corpus)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_components_of_a_path_and_a_loop(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(60, 50), (50, 60), (70, 70)], "a long, b long")
    found = connected_components(links, new_run_folder(spark, "test"))
    assert {(r.doc_id, r.component_id) for r in found.collect()} == (
        {(k, 0) for k in range(41)} | {(50, 50), (60, 50)})


def test_passages_are_found_with_edits(spark):
    shared = [f"s{k}" for k in range(60)]
    edited = shared[:20] + ["other"] + shared[21:]
    longer = shared[:30] + ["more"] + shared[30:]

    def own(doc, n):
        return [f"d{doc}x{k}" for k in range(n)]

    texts = {1: own(1, 80) + shared + own(11, 30), 2: own(2, 10) + shared, 3: own(3, 33) + edited + own(13, 90),
             4: longer + own(4, 40), 5: own(5, 300), 6: own(6, 20) + shared[:49], 7: []}
    table = spark.createDataFrame([(k, " ".join(v)) for k, v in texts.items()] + [(8, None)], "doc_id long, text string")
    rows = {r.doc_id: tuple(r)[1:] for r in repeated_passages.repeated_passages(table).collect()}
    assert rows == {2: (10, 60, 1, 80, 60, 60), 3: (33, 60, 1, 80, 60, 59), 4: (0, 61, 1, 80, 60, 60)}


@pytest.mark.parametrize(("words", "changed", "least_found"), [(60, 3, 0.99), (60, 6, 0.97), (80, 8, 0.98), (60, 12, 0.7)])
def test_edited_passages_are_found(spark, words, changed, least_found):
    generator, texts, trials = random.Random(words + changed), {}, 200
    for k in range(trials):
        shared = [f"s{k}x{i}" for i in range(words)]
        edited = list(shared)
        for i in generator.sample(range(1, words - 1), changed):
            edited[i] = f"e{k}x{i}"
        for doc, passage in ((k, shared), (trials + k, edited)):
            texts[doc] = " ".join([f"a{doc}x{i}" for i in range(70)] + passage + [f"b{doc}x{i}" for i in range(70)])
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = repeated_passages.repeated_passages(table).collect()
    assert all(r.source_doc_id == r.doc_id - trials and r.equal_words >= 0.8 * r.n_words for r in rows)
    found = len({r.doc_id for r in rows}) / trials
    assert found >= least_found, found


def test_chains_are_aligned_together_as_one_by_one():
    generator = np.random.default_rng(3)
    size, margin = repeated_passages.SEED_WORDS, repeated_passages.MARGIN
    texts, others, singles, places = [], [], [], []
    for _ in range(400):
        text = generator.integers(0, 1000, generator.integers(size, 200)).astype(np.uint32)
        other = np.where(generator.random(len(text)) < generator.choice([0, 0.1, 0.3]), 1000, text).astype(np.uint32)
        start = int(generator.integers(0, len(text) - size + 1))
        last = int(generator.integers(start, len(text) - size + 1))
        x = np.unique([start, last])
        low = max(start - margin, 0)
        text_part = text[low:last + size + margin]
        singles.append(repeated_passages.align(text_part, other[low:last + size + margin], x - low, x - low))
        places.append((sum(map(len, texts)), len(text), start, last - start + size, low))
        texts.append(text)
        others.append(other)
    first, length, start, sizes, low = np.array(places).T
    bounds = np.stack([first, first + length])
    before, found, equal = repeated_passages.align_straight(
        np.concatenate(texts), np.concatenate(others), bounds, bounds, first + start, first + start, sizes)
    rows = list(zip((start - before).tolist(), found.tolist(), equal.tolist()))
    expected = [(low + a, b - a, same) for low, (a, b, _, _, same) in zip(low.tolist(), singles)]
    assert [r if r[1] else None for r in rows] == [e if e[1] >= 50 else None for e in expected]
    assert 0 < sum(r[1] > 0 for r in rows) < len(rows)


def test_passages_within_earlier_ones_are_left_out():
    generator = np.random.default_rng(4)
    rows = np.sort(generator.integers(0, 20, 600))
    starts = generator.integers(0, 60, 600)
    ends = starts + generator.integers(1, 30, 600)
    kept = [k for k in range(600) if not any(
        rows[i] == rows[k] and starts[i] <= starts[k] and ends[k] <= ends[i] for i in range(k))]
    assert repeated_passages._not_covered(rows, starts, ends) == kept


def test_a_passage_of_many_documents_is_dealt_to_several_parts(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CHAINS_PER_PART", 5)
    shared = " ".join(f"s{k}" for k in range(60))
    table = spark.createDataFrame([(doc, f"d{doc} {shared} e{doc}") for doc in range(40)], "doc_id long, text string")
    rows = repeated_passages.repeated_passages(table).collect()
    assert sorted(map(tuple, rows)) == [(doc, 1, 60, 0, 1, 60, 60) for doc in range(1, 40)]


def test_chunks_leave_only_their_first_place(spark):
    lines = [f"line {k} of text" for k in range(40)]
    texts = {1: "\n".join(lines), 2: "\n".join(["new start", *lines, "new end"]), 3: None, 4: "", 5: "\n".join(lines)}
    table = spark.createDataFrame([(k, v, "x") for k, v in texts.items()], "doc_id long, text string, removed string")
    result = line_chunks.remove_repeated_chunks(table)
    assert result.columns == table.columns
    left = {r.doc_id: r.text for r in result.collect()}
    assert left[1] == texts[1] and left[3] is None and left[4] == ""
    assert left[2] == "new start\nnew end" and left[5] == ""


def test_whole_repeated_runs_go(spark):
    texts = {1: "a\nb\n\nc\nd\ne", 2: "x\nb\n\nc\ny\nd\nz", 3: "b\nc\nd\r\n \r\ne", 4: "q\nd\ne\n\nq\nd\ne\nr\n",
             5: "a\n\n\nb", 6: "\n\n", 7: "f\nf\nf"}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    left = {r.doc_id: r.text for r in line_chunks.remove_repeated_chunks(table, least_words=0).collect()}
    assert left == texts | {2: "x\ny\nd\nz", 4: "q\n\nr\n", 7: "f"}


def test_short_lines_that_meet_by_chance_stay(spark):
    notice = "\n".join(f"Clause {k}: this notice must stay with every copy" for k in "ab")
    texts = {1: f"{notice}\ndef f(x):\n    if x:\n        return 1\n    return 0",
             2: f"def g(y):\n    y += 1\n    while y:\n        return 1\n    return 0\n{notice}", 3: notice[:-6]}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    left = {r.doc_id: r.text for r in line_chunks.remove_repeated_chunks(table, least_words=18).collect()}
    assert left == texts | {2: texts[2].removesuffix("\n" + notice)}


def test_no_repeated_lines_are_left(documents, corpus):
    seen, expected = set(), {}
    for doc, text in sorted(corpus.items()):
        lines = text.split("\n") if text else []
        filled = [k for k, line in enumerate(lines) if line.strip()]
        gone = set()
        for first, last in zip(filled, filled[1:]):
            chunk = tuple(lines[first:last + 1])
            gone |= set(range(first, last + 1)) if chunk in seen else set()
            seen.add(chunk)
        expected[doc] = "\n".join(line for k, line in enumerate(lines) if k not in gone) if text else text
    left = line_chunks.remove_repeated_chunks(documents, least_words=0)
    assert {r.doc_id: r.text for r in left.collect()} == expected
    assert expected != corpus


def test_benchmark_items_are_found_whatever_their_punctuation(spark):
    item = "The quick brown fox, it seems, has jumped over nine lazy dogs before noon today."
    padding = " ".join(f"p{k}" for k in range(70))
    texts = {1: f"{padding}\n{item}%%% {padding}", 2: item.upper(), 3: padding, 4: None, 5: "fox", 6: "tiny item"}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "tiny item")], "item_id long, text string")
    rows = {(r.doc_id, r.item_id, r.first_word) for r in contamination.contaminated_passages(table, benchmark).collect()}
    assert rows == {(1, 7, 70), (2, 7, 0), (6, 10, 0)}
    assert contamination.contaminated_passages(table, benchmark.where("item_id = 8")).count() == 0


def test_empty_tables(no_documents, documents):
    assert near_duplicates.near_duplicate_groups(no_documents).count() == 0
    assert repeated_passages.repeated_passages(no_documents).count() == 0
    assert line_chunks.remove_repeated_chunks(no_documents).count() == 0
    benchmark = no_documents.selectExpr("doc_id as item_id", "text")
    assert contamination.contaminated_passages(documents, benchmark).count() == 0
