"""Place-name normalization as a JVM column expression (no Python UDF).

Letters with diacritics become their base letters whether composed or decomposed, the acute accent
sign becomes an apostrophe, the text is lower-cased and outer white space is stripped. Spark has no
transliteration function, so the composed letters are mapped with ``translate`` through a table
derived from the Unicode decompositions, combining marks are removed with a regex, and the few
Latin letters without a decomposition are spelled out with ``replace``.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin letters that have no canonical decomposition, with their usual ASCII spelling.
LETTERS_WITHOUT_DECOMPOSITION = {
    "ß": "ss", "ẞ": "SS", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE", "þ": "th", "Þ": "Th",
    "ø": "o", "Ø": "O", "đ": "d", "Đ": "D", "ð": "d", "Ð": "D", "ł": "l", "Ł": "L", "ı": "i",
    "ħ": "h", "Ħ": "H", "ŧ": "t", "Ŧ": "T",
}

# Symbols mapped to ASCII: the acute accent sign and the no-break space.
SYMBOLS = {"\u00b4": "'", "\u00a0": " "}

# Code point blocks scanned for composed letters: Latin-1 Supplement to Latin Extended-B, and
# Latin Extended Additional.
_SCANNED_BLOCKS = ((0x00C0, 0x0250), (0x1E00, 0x1F00))

# White space stripped at both ends: ASCII white space, every Unicode separator and NEL.
_OUTER_SPACE = r"^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$"


@lru_cache(maxsize=1)
def composed_letter_table() -> tuple[str, str]:
    """(source, target) strings for ``translate``: each composed Latin letter to its base letter."""
    source, target = [], []
    for lo, hi in _SCANNED_BLOCKS:
        for code in range(lo, hi):
            ch = chr(code)
            decomposed = unicodedata.normalize("NFD", ch)
            base = decomposed[0]
            if (
                len(decomposed) > 1
                and base.isascii()
                and base.isalpha()
                and all(unicodedata.combining(m) for m in decomposed[1:])
            ):
                source.append(ch)
                target.append(base)
    for ch, ascii_text in {**LETTERS_WITHOUT_DECOMPOSITION, **SYMBOLS}.items():
        if len(ascii_text) == 1:
            source.append(ch)
            target.append(ascii_text)
    return "".join(source), "".join(target)


def normalize_text(col: Column | str) -> Column:
    """Transliterate to ASCII letters, lower-case, strip outer white space; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    c = F.regexp_replace(c, r"\p{M}", "")
    source, target = composed_letter_table()
    c = F.translate(c, source, target)
    for ch, ascii_text in LETTERS_WITHOUT_DECOMPOSITION.items():
        if len(ascii_text) > 1:
            c = F.replace(c, F.lit(ch), F.lit(ascii_text))
    return F.regexp_replace(F.lower(c), _OUTER_SPACE, "")


def normalize_place(col: Column | str, missing: str = "nan") -> Column:
    """``normalize_text`` with a missing name written as ``missing``, as the cleaning recipes do."""
    return F.coalesce(normalize_text(col), F.lit(missing))
