"""Find license notices by conditional compression.

Lines around a word that may state a license form a block, since notices are wrapped at any width. The
block's words are aligned with each notice, and the lines that hold the notice are compressed alone and
again with the notice as zstandard's raw dictionary. The notice that saves the most names the license,
if the wording confirms it: the words that tell this license from others are all there, and few other
words of the notice are missing. SPDX tags name their licenses themselves.
"""

from __future__ import annotations

import difflib
import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# License, notice, and the words without which the notice would name another license.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0", "apache 2.0"),
    ("MIT", "Released under the MIT License", "mit"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files", "free charge copy software"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3", "gnu general 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2", "gnu general 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3", "gnu lesser 3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3", "gnu affero 3"),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0", "mozilla 2.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met", "redistribution source binary"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License", "bsd 3-clause"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0", "cc by 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0", "cc by-sa 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0", "cc by-nc 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0", "cc0 1.0"),
    ("CC-BY-4.0", "Distributed under CC BY 4.0", "cc by 4.0"),
    ("CC-BY-SA-4.0", "Distributed under CC BY-SA 4.0", "cc by-sa 4.0"),
    ("CC-BY-NC-4.0", "Distributed under CC BY-NC 4.0", "cc by-nc 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License",
     "creative commons attribution 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
                     "License", "creative commons attribution-sharealike 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
                     "License", "creative commons attribution-noncommercial 4.0"),
    *((license_id, f"you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
                   f"the Free Software Foundation, either version {version} of the License, or (at your option) "
                   "any later version", f"gnu {name.split()[0].lower()} published {version}")
      for license_id, name, version in (
          ("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
          ("LGPL-2.0", "Library General Public License", "2"), ("LGPL-2.1", "Lesser General Public License", "2.1"),
          ("LGPL-3.0", "Lesser General Public License", "3"), ("AGPL-3.0", "Affero General Public License", "3"))),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla 2.0"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to "
                     "endorse or promote products derived from this software without specific prior written "
                     "permission", "neither name endorse promote permission"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted", "permission use copy modify fee granted"),
    ("Unlicense", "This is free and unencumbered software released into the public domain",
     "unencumbered public domain"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse "
                "Public License v2.0", "eclipse v2.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse "
                "Public License 2.0", "eclipse 2.0"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse "
                "Public License v1.0", "eclipse v1.0"),
)

# License, its full name and version as titles and short notices give them, and its short names.
NAMES = (
    ("Apache-2.0", "Apache License", "2.0", ("Apache-2.0", "Apache 2.0", "Apache2")),
    ("MIT", "MIT License", "", ("MIT",)),
    ("GPL-2.0", "GNU General Public License", "2", ("GPLv2", "GPL-2.0", "GPL 2")),
    ("GPL-3.0", "GNU General Public License", "3", ("GPLv3", "GPL-3.0", "GPL 3")),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", ("LGPLv2.1", "LGPL-2.1", "LGPL 2.1")),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", ("LGPLv3", "LGPL-3.0", "LGPL 3")),
    ("AGPL-3.0", "GNU Affero General Public License", "3", ("AGPLv3", "AGPL-3.0", "AGPL 3")),
    ("MPL-2.0", "Mozilla Public License", "2.0", ("MPL-2.0", "MPL 2.0", "MPLv2")),
    ("EPL-1.0", "Eclipse Public License", "1.0", ("EPL-1.0", "EPL 1.0")),
    ("EPL-2.0", "Eclipse Public License", "2.0", ("EPL-2.0", "EPL 2.0")),
    ("BSD-2-Clause", "BSD 2-Clause License", "", ("BSD-2-Clause", "BSD 2-Clause")),
    ("BSD-3-Clause", "BSD 3-Clause License", "", ("BSD-3-Clause", "BSD 3-Clause")),
    *((f"CC-{kind}-{version}", f"Creative Commons {kind}", version, (f"CC {kind} {version}", f"CC-{kind}-{version}"))
      for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for version in ("2.0", "3.0", "4.0")),
)


def _short_notices() -> list[tuple[str, str, str]]:
    """Titles and one-line notices made of the names of licenses, as entries of ``NOTICES``."""
    found = []
    for license_id, name, version, short_names in NAMES:
        titles = [f"{name} version {version}", f"{name} v{version}"] if version else [name]
        found += [(license_id, title, title.lower().replace(" version", "")) for title in titles]
        for short in short_names:
            found += [(license_id, notice, f"{word} {short.lower()}") for notice, word in (
                (f"License: {short}", "license"), (f"Licensed under {short}", "licensed"),
                (f"Licensed under the {short} License", "licensed"), (f"Available under {short}", "under"))]
    return found

# Frames without a magic number or size, since notices are short.
PARAMETERS = zstandard.ZstdCompressionParameters.from_level(
    19, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, min_match=3)

SPDX_TAG = re.compile(r"(?i:SPDX-License-Identifier):\s*(\(*[\w.+-]+\)*(?:\s+(?:AND|OR|WITH)\s+\(*[\w.+-]+\)*)*)")

# A notice with one of these words shortly before it, in the same sentence, states what does not hold.
NEGATIONS = {"not", "never", "without", "isn", "aren", "wasn", "longer", "neither"}
NEGATION_REACH = 5

# Blocks of at most so many characters are remembered, so a worker holds a few megabytes of them.
REMEMBERED_CHARACTERS = 1_000

# Only blocks around a line with one of these words are compared.
CANDIDATE = r"(?i)licen[cs]|permission|redistribution|public domain|creative commons|\bcc0?\b"

# Words on either side of such a line that belong to its block; the longest notice has 41.
BLOCK_WORDS = 60
# Words that may be put in between two words of a wrapped notice.
MOST_BETWEEN = 8

LEAST_SAVING = 0.25
MOST_MISSING = 0.4


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+(?:[.-][^\W_]+)*", text.lower())


@dataclass(frozen=True)
class Match:
    """A license, and the first and last line that state it."""

    license_id: str
    saving: float
    missing: int
    first: int
    last: int


def _compressor(notice: str = "") -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(notice.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(compression_params=PARAMETERS, **({"dict_data": known} if notice else {}))


_with_notice = functools.lru_cache(maxsize=1_000)(_compressor)


def _saving(text: str, notice: str) -> float:
    """Share of the compressed bytes, those of an empty frame apart, that knowing the notice saves."""
    data, alone = text.strip().lower().encode(), _with_notice()
    frame = len(alone.compress(b""))
    return 1 - (len(_with_notice(notice).compress(data)) - frame) / (len(alone.compress(data)) - frame)


def _aligned(expected: list[str], words: list[str], most_between: int) -> list[difflib.Match]:
    """Equal runs of words in order, without those that lie too far from the others."""
    parts: list[list[difflib.Match]] = [[]]
    for run in difflib.SequenceMatcher(None, expected, words, autojunk=False).get_matching_blocks()[:-1]:
        if parts[-1] and (run.b - parts[-1][-1].b) - (run.a - parts[-1][-1].a) > most_between:
            parts.append([])
        parts[-1].append(run)
    return max(parts, key=lambda part: sum(run.size for run in part))


def license_of(block: str) -> Match | None:
    """The license that a block of lines states, if any."""
    return (_remembered if len(block) <= REMEMBERED_CHARACTERS else _license_of)(block)


def _negated(words: list[str], sentences: list[int], first: int) -> bool:
    """Whether the words before ``first``, in its sentence, deny what follows."""
    before = range(max(0, first - NEGATION_REACH), first)
    return any(words[k] in NEGATIONS and sentences[k] == sentences[first] for k in before)


def _license_of(block: str) -> Match | None:
    lines = block.split("\n")
    placed = [(word, k) for k, line in enumerate(lines) for word in _words(line)]
    words, found = [word for word, _ in placed], []
    sentences = [k for k, sentence in enumerate(re.split(r"[.!?;:]\s|\n\s*\n", block)) for _ in _words(sentence)]
    known = set(words)
    for license_id, notice, telling in _all_notices():
        if not telling <= known:
            continue
        expected = _words(notice)
        runs = _aligned(expected, words, MOST_BETWEEN if len(lines) > 1 else len(words))
        same = [word for run in runs for word in expected[run.a:run.a + run.size]]
        missing = len(expected) - len(same)
        if not telling <= set(same) or missing > MOST_MISSING * len(expected):
            continue
        if _negated(words, sentences, runs[0].b):
            continue
        first, last = placed[runs[0].b][1], placed[runs[-1].b + runs[-1].size - 1][1]
        text = "\n".join(lines[first:last + 1]).strip()
        saving = _saving(text, notice)
        if saving >= LEAST_SAVING * min(1.0, len(notice) / len(text)):
            found.append(Match(license_id, saving, missing, first, last))
    return max(found, key=lambda match: match.saving, default=None)


_remembered = functools.lru_cache(maxsize=10_000)(_license_of)


@functools.cache
def _all_notices() -> list[tuple[str, str, frozenset[str]]]:
    return [(license_id, notice, frozenset(telling.split())) for license_id, notice, telling in (
        *NOTICES, *_short_notices())]


def _tagged(line: str, at: int) -> list[Match]:
    """The licenses that SPDX tags in a line name; exceptions to a license are not licenses."""
    named = [license_id.strip("() ") for tag in SPDX_TAG.findall(line)
             for license_id in re.split(r"\s+(?:AND|OR)\s+", re.sub(r"\s+WITH\s+[\w.+-]+", "", tag))]
    return [Match(name, _saving(line, f"SPDX-License-Identifier: {name}"), 0, at, at)
            for name in dict.fromkeys(named)]


def notices_in(text: str) -> list[Match]:
    """All notices of a text in order. A line belongs to one notice, or to the tags in it."""
    lines = text.split("\n")
    candidates = [k for k, line in enumerate(lines) if re.search(CANDIDATE, line)]
    found, taken = [], set()
    for k in candidates:
        alone = license_of(lines[k])
        matches = _tagged(lines[k], k) or ([replace(alone, first=k, last=k)] if alone else [])
        found += matches
        taken |= {k} if matches else set()

    def reach(k: int, step: int) -> int:
        """The last line in one direction that belongs to the block of line ``k``."""
        words = 0
        while 0 <= k + step < len(lines) and k + step not in taken and words < BLOCK_WORDS:
            k += step
            words += len(_words(lines[k]))
        return k

    for k in candidates:
        while k not in taken:
            start = reach(k, -1)
            match = license_of("\n".join(lines[start:reach(k, 1) + 1]))
            if not match:
                break
            found.append(replace(match, first=start + match.first, last=start + match.last))
            taken |= set(range(start + match.first, start + match.last + 1))
    return sorted(found, key=lambda match: match.first)


def license_notices(documents: DataFrame) -> DataFrame:
    """One row per notice that states a known license, and per license in an SPDX tag.

    Returns doc_id, line (where the notice begins, from 0), license_id, saving (share of compressed bytes
    that the notice saves) and missing_words (words of the notice that the text lacks). A notice may be
    wrapped over several lines. Whole texts are read. Documents without a notice, and null or empty texts,
    give no rows; repeated notices each give one. Other columns are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, match) for row, text in enumerate(batch["text"].to_pylist()) for match in notices_in(text)]
            matches = [match for _, match in found]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].take(pa.array([row for row, _ in found], pa.int64())),
                pa.array([m.first for m in matches], pa.int32()),
                pa.array([m.license_id for m in matches], pa.string()),
                pa.array([m.saving for m in matches], pa.float64()),
                pa.array([m.missing for m in matches], pa.int32()),
            ], names=["doc_id", "line", "license_id", "saving", "missing_words"])

    texts = documents.where(F.col("text").rlike(CANDIDATE)).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(
        scan, "doc_id long, line int, license_id string, saving double, missing_words int")
