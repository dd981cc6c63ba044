"""Quality rules, language-model scores, licenses, token tables, lengths and packing."""

import math
import struct
import zlib
from collections import Counter

import brute_force
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm import (
    boosted_trees, language_model, licenses, packing, quality, token_lengths, token_table, tokens,
)
from orderlens.sources.tables import read_table
from orderlens.storage import new_run_folder


def encoded(corpus):
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer())
    return {doc: tokenizer.encode(text or "", add_special_tokens=False).ids + [tokens.END_ID]
            for doc, text in sorted(corpus.items())}


def crc(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_token_table_round_trip(spark, documents, corpus):
    folder = new_run_folder(spark, "test")
    token_table.write_tokens(documents, folder)
    table, start = token_table.read_tokens(spark, folder), 0
    rows = {r.doc_id: r for r in table.collect()}
    sums = {r.doc_id: r.ids_crc32 for r in token_table.token_checksums(table).collect()}
    for doc, ids in encoded(corpus).items():
        assert (rows[doc].start, rows[doc].n_tokens, rows[doc].token_ids) == (start, len(ids), ids)
        assert sums[doc] == crc(ids)
        start += len(ids)


def test_packing_places_every_token_once(documents, corpus, no_documents):
    ids = encoded(corpus)
    for size in (50_000, 20):
        rows = packing.pack_documents(documents, partition_pieces=size).toPandas()
        for row in rows.itertuples():
            assert crc(ids[row.doc_id][row.start:row.start + row.length]) == row.ids_crc32
        assert rows.groupby("doc_id").length.sum().to_dict() == {doc: len(x) for doc, x in ids.items()}
        for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
            assert sequence.length.sum() <= 1024
            assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
        assert rows.sequence_id.nunique() <= math.ceil(rows.length.sum() / 1024) + 3
    assert packing.pack_documents(no_documents).count() == 0


def test_lower_bound_never_exceeds_a_packing():
    random = np.random.default_rng(3)
    for low, high in ((1, 1025), (300, 700), (500, 520), (1, 40)):
        lengths = random.integers(low, high, 500)
        used = packing.best_fit_decreasing(lengths, 1024)[2]
        assert math.ceil(lengths.sum() / 1024) <= packing.sequences_needed(lengths, 1024) <= used
    assert packing.sequences_needed(np.full(10, 513), 1024) == 10


def test_context_limits(documents, corpus, no_documents):
    lengths = np.array([len(ids) - 1 for ids in encoded(corpus).values()])
    rows = token_lengths.token_length_report(documents).collect()
    assert {r.n_tokens for r in rows} == set(lengths.tolist())
    for r in rows:
        assert r.documents == (lengths == r.n_tokens).sum()
        assert r.longer_tokens == lengths[lengths > r.n_tokens].sum()
        assert r.truncated_tokens == np.minimum(lengths, r.n_tokens).sum()
        assert math.isclose(r.share_within, (lengths <= r.n_tokens).mean())
    assert token_lengths.token_length_report(no_documents).count() == 0


def test_statistics(documents, corpus, no_documents):
    trees = boosted_trees.fit(np.zeros((4, len(quality.FEATURES))), np.ones(4), np.zeros(len(quality.FEATURES)))
    for row in quality.assess(documents, trees).collect():
        expected = brute_force.statistics(corpus[row.doc_id])
        assert tuple(row[name] for name in quality.COUNTS) == expected
        assert row.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert row.kept == (not row.base_failed)
    assert quality.assess(no_documents, trees).count() == 0
    assert quality.keep_good(documents, trees).columns == documents.columns


def test_trees_classify_held_out_documents(spark, sf001):
    texts, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    held_out = F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(3)) == 0
    trees = quality.train(texts, labels.where(~held_out))
    rows = quality.assess(texts, trees).join(labels.where(held_out), "doc_id").collect()
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in rows]) > 0.95


def test_trees_obey_monotonic_constraints():
    random = np.random.default_rng(5)
    data = random.random((3_000, 2))
    labels = (np.sin(9 * data[:, 0]) + data[:, 1] > 0.7).astype(float)
    trees = boosted_trees.fit(data, labels, np.array([-1, 0]))
    grid = np.linspace(0, 1, 200)
    for other in (0.1, 0.5, 0.9):
        assert (np.diff(trees.log_odds(np.stack([grid, np.full(200, other)], axis=1))) <= 1e-9).all()


def plain_scores(corpus):
    """doc_id -> (number of words, log score) by a three-word backoff model held in plain counters."""
    own = {doc: ["<s>", "<s>", *words] if (words := brute_force.words(text)) else []
           for doc, text in corpus.items()}
    counts = Counter(tuple(words[i:i + n]) for words in own.values() for n in (1, 2, 3)
                     for i in range(len(words) - n + 1))
    texts = sum(bool(words) for words in own.values())
    total = sum(map(len, own.values())) - 2 * texts
    counts["<s>",] = texts
    for doc, words in own.items():
        here = Counter(tuple(words[i:i + n]) for n in (2, 3) for i in range(len(words) - n + 1))
        score = 0.0
        for a, b, c in zip(words, words[1:], words[2:]):
            if counts[a, b, c] > here[a, b, c]:
                score += math.log((counts[a, b, c] - here[a, b, c]) / counts[a, b])
            elif counts[b, c] > here[b, c]:
                score += math.log(0.4 * (counts[b, c] - here[b, c]) / counts[b,])
            else:
                score += math.log(0.16 * counts[c,] / total)
        yield doc, (max(len(words) - 2, 0), score)


@pytest.mark.parametrize("frequent", [3, 40, 1_000_000])
def test_scores_match_a_plain_model(documents, corpus, no_documents, frequent):
    expected = dict(plain_scores(corpus))
    rows = language_model.language_model_scores(documents, frequent_windows=frequent, bucket_windows=100).collect()
    assert len(rows) == len(expected)
    for row in rows:
        n_words, score = expected[row.doc_id]
        assert row.n_words == n_words and math.isclose(row.log_score, score, abs_tol=1e-6)
        assert (row.mean_log_score is None) == (not n_words)
    assert language_model.language_model_scores(no_documents).count() == 0


def shuffled_bytes(plan):
    """Bytes that the exchanges of an executed plan wrote."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return shuffled_bytes(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return shuffled_bytes(plan.plan())
    if kind == "ReusedExchangeExec":
        return 0
    own = plan.metrics().apply("shuffleBytesWritten").value() if kind == "ShuffleExchangeExec" else 0
    return own + sum(shuffled_bytes(plan.children().apply(k)) for k in range(plan.children().size()))


def test_frequent_words_are_not_sent_more_often(spark):
    words = np.random.default_rng(5).integers(0, 400, (2, 200, 200)).min(axis=0)
    texts = [(doc, " ".join(f"w{word}" for word in row)) for doc, row in enumerate(words)]
    sent = []
    for some in (texts[:50], texts):  # many words pass 100 occurrences in the second only
        scores = language_model.language_model_scores(
            spark.createDataFrame(some, "doc_id long, text string"), frequent_windows=100)
        assert len(scores.collect()) == len(some)
        sent.append(shuffled_bytes(scores._jdf.queryExecution().executedPlan()))
    assert 0 < sent[1] < 4.2 * sent[0], sent


def test_unseen_words_score_below_ordinary_text(spark, corpus):
    gibberish = " ".join(f"unseen{i}" for i in range(300_000))  # made up: no word occurs twice
    texts = [*corpus.items(), (1000, gibberish), (1001, "other0 other1 other2 other3 other4")]
    rows = {r.doc_id: r.mean_log_score for r in language_model.language_model_scores(
        spark.createDataFrame(texts, "doc_id long, text string")).collect() if r.n_words > 3}
    assert max(rows.pop(1000), rows.pop(1001)) < min(rows.values())


def test_license_notices(spark):
    texts = {1: "intro\nLicensed under the Apache License, Version 2.0.\nReleased under the MIT License", 2: None,
             3: "Under the GNU General Public License version 2 only", 4: "My driving license is new.", 5: "",
             6: "Licensed under CC BY-SA 4.0."}
    rows = licenses.license_notices(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line, r.license_id) for r in rows} == {
        (1, 1, "Apache-2.0"), (1, 2, "MIT"), (3, 0, "GPL-2.0"), (6, 0, "CC-BY-SA-4.0")}


def test_wrapped_notices_and_tags():
    gnu = ("# This program is free software{} you can redistribute it and/or modify\n"
           "# it under the terms of the GNU {}General Public License as published by\n"
           "# the Free Software Foundation{} either version {} of the License, or\n# (at your option) any later version.")
    notices = {
        "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
               "of this software and associated documentation files (the \"Software\"), to deal\n"
               "in the Software without restriction, including without limitation the rights",
        "BSD": "Redistribution and use in source and binary forms, with or without\n"
               "modification, are permitted provided that the following conditions are met:",
        "GPL-2.0": gnu.format(";", "", ";", 2), "GPL-3.0": gnu.format(":", "", ",", 3),
        "LGPL-2.1": gnu.format(";", "Lesser ", ";", 2.1), "AGPL-3.0": gnu.format(":", "Affero ", ",", 3),
        "Apache-2.0": " * Licensed under the Apache\n * License, Version 2.0 (the \"License\");\n"
                      " * you may not use this file except in compliance with the License.",
        "MPL-2.0": "/* This Source Code Form is subject to the terms of the Mozilla Public\n"
                   " * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can obtain one",
        "CC-BY-4.0": "Distributed under CC BY 4.0",
    }
    for license_id, notice in notices.items():
        text = f"A short tool for lists.\n\n{notice}\n\nimport os\nprint(os.name)"
        assert [(m.license_id, m.first) for m in licenses.notices_in(text)] == [(license_id, 2)]
    everything = "\n\n".join(notices.values())
    assert [m.license_id for m in licenses.notices_in(everything)] == list(notices)
    tags = "// SPDX-License-Identifier: MIT\n# SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR BSD-2-Clause"
    assert [(m.license_id, m.first) for m in licenses.notices_in(tags)] == [
        ("MIT", 0), ("GPL-2.0-only", 1), ("BSD-2-Clause", 1)]
    assert licenses.notices_in("The people at MIT got\na new driving license.\nPermission was granted.") == []


def test_titles_short_names_and_denials():
    texts = {
        "                                 Apache License\n                           Version 2.0, January 2004\n"
        "                        http://www.apache.org/licenses/": "Apache-2.0",
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007": "GPL-3.0",
        "MIT License": "MIT", "License: MIT": "MIT", "License: Apache-2.0": "Apache-2.0", "Licensed under GPLv3": "GPL-3.0",
        "Available under CC BY 3.0": "CC-BY-3.0", "Licensed under CC BY 3.0.": "CC-BY-3.0",
        "GNU Lesser General Public License v2.1": "LGPL-2.1", "Eclipse Public License - v 2.0": "EPL-2.0",
        "Eclipse Public License v2.0": "EPL-2.0", "This is not bad. Released under the MIT License": "MIT",
        "This code is not released under the MIT License": None, "It was never licensed under GPLv3": None,
        "My license arrived; MIT wrote to me": None, "the license of a driver": None,
    }
    for text, license_id in texts.items():
        for block in (text, f"import os\n\n{text}\n\nprint(os.name)"):
            assert [m.license_id for m in licenses.notices_in(block)] == [license_id] * (license_id is not None), block
    assert licenses.license_of("x " * 2_000_000) is None
    assert licenses._remembered.cache_info().currsize <= 10_000
