"""Column-level text routines: link keys, accent and punctuation stripping,
number parsing and list sizing.

Everything here except :func:`strip_accents` is a native Spark expression, so
it stays inside whole-stage codegen. ``strip_accents`` needs Unicode
compatibility decomposition, which Spark lacks, and runs as an Arrow-batched
pandas UDF.
"""

from __future__ import annotations

import functools
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The source data's missing-value token: a backslash followed by capital N.
NULL_TOKEN = "\\N"

# Letters that have no canonical decomposition but still fold to plain ASCII
# in a link key, with their expansions (capitals alike).
LATIN_EXPANSIONS = {
    "ß": "ss", "ẞ": "ss",
    "æ": "ae", "Æ": "ae",
    "œ": "oe", "Œ": "oe",
    "ø": "o", "Ø": "o",
    "ł": "l", "Ł": "l",
    "đ": "d", "Đ": "d",
    "þ": "th", "Þ": "th",
}

# The 32 ASCII punctuation characters.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def _fold(c: str) -> str:
    decomposed = unicodedata.normalize("NFD", c)
    head = decomposed[0]
    if head.isascii() and head.isalpha() and decomposed != c:
        return head
    return c


@functools.lru_cache(maxsize=1)
def ascii_fold_table() -> tuple[str, str]:
    """(from, to) strings for ``translate``: every code point whose canonical
    decomposition starts with an ASCII letter maps to that letter.

    Generated from the running interpreter's Unicode database, so the table
    follows a rule rather than a hand-kept list.
    """
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        c = chr(cp)
        folded = _fold(c)
        if folded != c:
            src.append(c)
            dst.append(folded)
    return "".join(src), "".join(dst)


def normalize_key_py(text: str | None) -> str | None:
    """Plain-Python statement of :func:`normalize_key`, for tests and docs."""
    if text is None:
        return None
    out = "".join(LATIN_EXPANSIONS.get(c, _fold(c)) for c in text)
    return out.lower()


def normalize_key(col: Column | str) -> Column:
    """Link key: Latin letters folded to ASCII, then lower-cased.

    Accented letters lose their marks, the letters in ``LATIN_EXPANSIONS``
    expand, and everything else (digits, punctuation, spaces, other scripts)
    passes through. NULL stays NULL. Idempotent and case-insensitive.
    """
    c = F.col(col) if isinstance(col, str) else col
    src, dst = ascii_fold_table()
    for letter, expansion in LATIN_EXPANSIONS.items():
        c = F.replace(c, F.lit(letter), F.lit(expansion))
    return F.lower(F.translate(c, src, dst))


def strip_accents_py(text: str | None) -> str | None:
    """NFKD with combining marks removed; case and undecomposable letters kept."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def _strip_accents_udf(s: pd.Series) -> pd.Series:
    return s.map(strip_accents_py, na_action="ignore")


def strip_accents(col: Column | str) -> Column:
    """Compatibility-decompose (NFKD) and drop combining marks.

    Unlike :func:`normalize_key` this keeps case and keeps letters such as
    ``ß`` or ``ø``; ligatures like ``ﬁ`` expand to ``fi``.
    """
    return _strip_accents_udf(F.col(col) if isinstance(col, str) else col)


def strip_punctuation(col: Column | str) -> Column:
    """Delete the 32 ASCII punctuation characters; all other text stays."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"[\p{Punct}&&[\x00-\x7F]]", "")


def first_int(col: Column | str) -> Column:
    """First maximal run of ASCII digits as an int; NULL without digits or on
    32-bit overflow. ``1,440 min`` gives 1, ``(I) 2004`` gives 2004."""
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_extract(c, r"([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def count_items(col: Column | str, sep: str = ",") -> Column:
    """Number of pieces a text splits into at ``sep``: separators plus one.

    Empty pieces count, so ``''`` gives 1; NULL gives NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (F.length(c) - F.length(F.replace(c, F.lit(sep), F.lit(""))) + 1).cast("int")


def year_text(col: Column | str) -> Column:
    """A year stored as text: used only when the trimmed text is 1 to 4 ASCII
    digits, so NULL, the missing-value token, ``''`` and junk give NULL."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(c.rlike(r"^[0-9]{1,4}\z"), c.try_cast("int"))


def repaired_year(start: str = "startYear", end: str = "endYear") -> Column:
    """Start year, falling back to end year when the start year is missing."""
    return F.coalesce(year_text(start), year_text(end))


def null_token(col: Column | str, token: str = NULL_TOKEN) -> Column:
    """NULL where the text equals the missing-value token, else the text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c != token, c)
