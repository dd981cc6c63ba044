"""Plain versions of the operators' definitions."""

from __future__ import annotations

import re
from collections import Counter


def words(text: str | None, lower: bool = True) -> list[str]:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "") if lower else text or ""
    return re.findall(r"[^\x20\t-\r]+", text)


def near_duplicates(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """doc_id -> size of its shingle set, smallest doc_id of its group."""
    sets = {}
    for doc, text in texts.items():
        own = words(text)
        sets[doc] = {tuple(own[k:k + 4]) for k in range(max(1, len(own) - 3))} if own else set()
    group = {doc: doc for doc in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {doc: new if g == old else g for doc, g in group.items()}
    return {doc: (len(sets[doc]), group[doc]) for doc in texts}


def statistics(text: str | None) -> tuple[int, ...]:
    own = words(text, lower=False)
    windows = Counter(tuple(own[k:k + 3]) for k in range(len(own) - 2))
    repeated = {k + i for k in range(len(own) - 2) if windows[tuple(own[k:k + 3])] > 1 for i in range(3)}
    lines = [line for line in (text or "").split("\n") if words(line)]
    return (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))
