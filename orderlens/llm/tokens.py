"""Token ids of text columns, by a tokenizer file of the ``tokenizers`` library.

The file must hold a BPE tokenizer that splits text before merging, so that a text's ids are those of
its words one after the other. Each Python worker keeps the ids of the words it has seen, and only new
words reach the tokenizer. A special token's string in a text becomes that token, as it does in the
library unless told otherwise.
"""

from __future__ import annotations

import os
import re

import numpy as np
from tokenizers import Tokenizer

from orderlens.llm import spans

TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2

SLOT_BITS = 21

# The split that byte-level BPE makes before merging, for texts of the plain characters below.
_PRE_TOKENS = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
_PLAIN = re.compile(r"[\n\x20-\x7EÀ-ÖØ-öø-ſ]*")

# Byte-level BPE writes each byte as a printable character: itself where it is printable in Latin-1,
# else the next free code point from 256 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TEXT = {b: b for b in _PRINTABLE} | {
    b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


# The same for a BPE of whole words, for words of the characters of _LATIN in lower case.
_WORD_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")
_LATIN = re.compile(r"[\x21-\x7EÀ-ÖØ-öø-ÿ]*")
_TEXT_BYTES = {chr(text): byte for byte, text in _BYTE_TEXT.items()}


def default_tokenizer(name: str = TOKENIZER_FILE) -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_text(text: str) -> str:
    """``text`` as byte-level BPE writes it in its vocabulary."""
    return text.encode().decode("latin-1").translate(_BYTE_TEXT)


def token_bytes(token: str) -> bytes:
    """The bytes that a byte-level BPE vocabulary entry stands for."""
    return bytes(_TEXT_BYTES[character] for character in token)


class Encoder:
    """Encodes runs of texts by byte-level BPE; remembers the ids of words."""

    # Words that one worker remembers at most; beyond that it starts anew.
    remembered_words = 2_000_000

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._has_special = re.compile("|".join(map(re.escape, self.special)) or "(?!)").search
        self._forget()

    def _pieces(self, run: spans.Run) -> spans.Spans:
        return pieces_of(run, self.special)

    def _forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.starts = np.zeros(0, dtype=np.int64)
        self.lengths = np.zeros(0, dtype=np.int32)
        self.ids = np.zeros(1 << 16, dtype=np.int32)
        self.used = 0
        # The word that each slot has met last, so that most words are found without a search.
        self.slot_hash = np.zeros(1 << SLOT_BITS, dtype=np.uint64)
        self.slot_start = np.zeros(1 << SLOT_BITS, dtype=np.int32)
        self.slot_length = np.zeros(1 << SLOT_BITS, dtype=np.int32)

    def _word_ids(self, word: str) -> list[int]:
        if not _PLAIN.fullmatch(word) or self._has_special(word):
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        model = self.tokenizer.model
        return [token.id for part in _PRE_TOKENS.findall(word)
                for token in model.tokenize(_byte_text(part))]

    def _ids_of_words(self, words: list[str]) -> list[list[int]]:
        return [self._word_ids(word) for word in words]

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        found = self._ids_of_words(texts)
        lengths = np.fromiter(map(len, found), dtype=np.int32, count=len(found))
        total = int(lengths.sum())
        if self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(total, len(self.ids)), np.int32)])
        self.ids[self.used:self.used + total] = np.fromiter(
            (x for one in found for x in one), dtype=np.int32, count=total)
        at = np.searchsorted(self.known, hashes)
        starts = self.used + np.cumsum(lengths) - lengths
        self.known = np.insert(self.known, at, hashes)
        self.starts = np.insert(self.starts, at, starts)
        self.lengths = np.insert(self.lengths, at, lengths)
        self.used += total

    def _search(self, run: spans.Run, pieces: spans.Spans, hashes: np.ndarray,
                rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of the pieces ``rest`` are, after learning those never met."""
        words, first, which = np.unique(hashes[rest], return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.known, words), max(len(self.known) - 1, 0))
        new = self.known[at] != words if len(self.known) else np.ones(len(words), dtype=bool)
        if new.any():
            data = run.data.tobytes()
            chosen = rest[first[new]]
            self._learn(words[new], [data[s:e].decode("utf-8", "replace") for s, e in zip(
                pieces.starts[chosen].tolist(), pieces.ends[chosen].tolist())])
            at = np.searchsorted(self.known, words)
        return self.starts[at][which], self.lengths[at][which]

    def encode(self, run: spans.Run) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows of ``run`` in order, and where each row's ids begin and end."""
        if len(self.known) > self.remembered_words:
            self._forget()
        pieces = self._pieces(run)
        if not len(pieces.starts):
            return np.zeros(0, dtype=np.int32), np.zeros(run.rows + 1, dtype=np.int64)
        hashes = pieces.hashes()
        slots = hashes >> np.uint64(64 - SLOT_BITS)
        rest = np.flatnonzero(self.slot_hash[slots] != hashes)
        starts, lengths = self.slot_start[slots].astype(np.int64), self.slot_length[slots]
        if len(rest):
            found = self._search(run, pieces, hashes, rest)
            starts[rest], lengths[rest] = found
            self.slot_hash[slots[rest]] = hashes[rest]
            self.slot_start[slots[rest]], self.slot_length[slots[rest]] = found
        lengths = lengths.astype(np.int64)
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)
        return self.ids[places], np.concatenate([[0], ends])[pieces.firsts]


class WordEncoder(Encoder):
    """Encodes by a BPE of whole words that drops white space, so that words are looked up alone."""

    def _pieces(self, run: spans.Run) -> spans.Spans:
        return spans.words(run)

    def _word_ids(self, word: str) -> list[int]:
        if not _LATIN.fullmatch(word) or self._has_special(word):
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        return [token.id for part in _WORD_PARTS.findall(word.lower())
                for token in self.tokenizer.model.tokenize(_byte_text(part))]


# Bytes by what they tell about the character that they end or begin: letters, other visible ASCII.
_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_MARK = np.array([0x21 <= b < 0x7F and not chr(b).isalnum() and b != 0x27 for b in range(256)])
_VISIBLE = np.array([0x21 <= b < 0x7F for b in range(256)])


def pieces_of(run: spans.Run, whole: list[str], *, at_marks: bool = True) -> spans.Spans:
    """Cut texts where the tokenizer's own split surely has a bound.

    That is before a space or line feed behind a visible character, behind a line feed between
    visible characters, and (``at_marks``) between a letter and a mark other than the apostrophe, but
    never within one of the strings ``whole``. Encoding piece by piece therefore changes nothing.
    """
    data = run.data
    if not len(data):
        return spans.spans_at(run, np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))
    before, after = data[:-1], data[1:]
    accented = np.zeros(len(before), dtype=bool)  # the second byte of À to ÿ but for × and ÷
    accented[1:] = (before[:-1] == 0xC3) & (before[1:] != 0x97) & (before[1:] != 0xB7)
    letter = _LETTER[before] | accented
    solid = letter | _VISIBLE[before]
    cuts = solid & ((after == 0x20) | (after == 0x0A))
    if at_marks:
        cuts |= letter & _MARK[after]
    cuts[1:] |= solid[:-1] & (before[1:] == 0x0A) & (_VISIBLE[after[1:]] | (after[1:] == 0xC3))
    inside = np.zeros(len(data), dtype=bool)
    inside[1:] = cuts
    text = data.tobytes() if whole else b""
    for one in map(str.encode, whole):
        at = text.find(one)
        while at >= 0:
            inside[at + 1:at + len(one)] = False
            at = text.find(one, at + len(one))
    inside[run.bounds[:-1][np.diff(run.bounds) > 0]] = True
    starts = np.flatnonzero(inside)
    return spans.spans_at(run, starts, np.append(starts[1:], len(data)))


_encoders: dict[str, Encoder] = {}


def encoder(path: str, kind: type[Encoder] = Encoder) -> Encoder:
    """This worker's encoder for the tokenizer file ``path``."""
    if path not in _encoders:
        _encoders[path] = kind(path)
    return _encoders[path]


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Put ``end_id`` behind each row's ids."""
    ends = bounds[1:] + np.arange(len(bounds) - 1)
    out = np.empty(len(ids) + len(ends), dtype=np.int32)
    other = np.ones(len(out), dtype=bool)
    other[ends] = False
    out[ends] = end_id
    out[other] = ids
    return out, np.concatenate([[0], ends + 1])
