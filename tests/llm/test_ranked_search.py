"""Ranked search against a plain computation over all documents and items."""

import math
import random
import re
from collections import Counter

import pytest

from orderlens.llm import ranked_search


def plain(texts, items, top):
    def terms(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)

    own = {doc: terms(text) for doc, text in texts.items()}
    count, total = sum(map(bool, own.values())), sum(map(len, own.values()))
    holders = Counter(term for words in own.values() for term in set(words))
    best = {}
    for item, text in items.items():
        scores = []
        for doc, words in own.items():
            length, score = 50 + 50 * len(words) * count // total, 0
            for term in set(terms(text)):
                often = words.count(term)
                if often:
                    weight = math.floor(1000 * math.log((2 * count + 2) / (2 * holders[term] + 1)))
                    score += weight * (1_000_000_000 * often // (1000 * often + 20 * length))
            if score > 0:
                scores.append((-score, doc))
        best[item] = [(rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return best


@pytest.fixture
def small_trees(monkeypatch):
    """Several blocks of documents and items, and nodes of few documents."""
    monkeypatch.setattr(ranked_search, "TREE_TERMS", 3_000)
    monkeypatch.setattr(ranked_search, "ITEM_TERMS", 60)
    monkeypatch.setattr(ranked_search, "LEAF", 3)


def test_best_documents(spark, documents, corpus, no_documents, small_trees):
    generator = random.Random(4)
    items = {k: " ".join(generator.choices([f"w{j}" for j in range(60)] + ["edit12", "Größere", "x9"], k=12))
             for k in range(8)}
    items |= {20: None, 21: "", 22: "nowhere-found", 23: "STRASSEN one, Text text"}
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    for top in (5, 50):
        rows = {}
        for row in ranked_search.best_documents(documents, table, top=top).collect():
            rows.setdefault(row.item_id, []).append((row["rank"], row.doc_id, row.score))
        expected = {item: best for item, best in plain(corpus, items, top).items() if best}
        assert {item: sorted(best) for item, best in rows.items()} == expected
    assert ranked_search.best_documents(no_documents, table).count() == 0
    assert ranked_search.best_documents(documents, table.limit(0)).count() == 0
