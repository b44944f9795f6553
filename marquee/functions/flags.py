"""Category flags for catalogue attributes.

The vocabularies are those the rating classifier was built around; callers
may pass their own.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Genre vocabulary, matched as substrings of the lower-cased genre list.
GENRES = [
    "action", "adventure", "animation", "biography", "crime", "family",
    "fantasy", "film-noir", "history", "horror", "mystery", "romance",
    "scifi", "sports", "thriller", "war", "comedy",
]

# Certificate vocabulary, matched by case-insensitive equality.
CERTIFICATES = ["Not Rated", "R", "PG-13", "Passed", "Approved"]

#: Certificate assumed when a title has none.
DEFAULT_CERTIFICATE = "Not Rated"


def flag_name(prefix: str, term: str) -> str:
    """Column name for a vocabulary term: lower case, ``[a-z0-9_]`` only."""
    return prefix + re.sub(r"[^a-z0-9]+", "_", term.lower()).strip("_")


def genre_flags(col: Column | str, genres: list[str] = GENRES,
                prefix: str = "genre_", mode: str = "substring", sep: str = ",") -> list[Column]:
    """One 0/1 column per genre. In ``substring`` mode a flag is 1 when the
    lower-cased list contains the genre anywhere; in ``token`` mode when one
    of the list's trimmed, lower-cased items equals it. NULL gives 0."""
    c = F.lower(F.col(col) if isinstance(col, str) else col)
    if mode == "token":
        items = F.transform(F.split(c, sep), lambda x: F.trim(x))
        hits = [F.array_contains(items, g.lower()) for g in genres]
    elif mode == "substring":
        hits = [c.contains(g) for g in genres]
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return [F.coalesce(h.cast("int"), F.lit(0)).alias(flag_name(prefix, g)) for h, g in zip(hits, genres)]


def certificate_flags(col: Column | str, certificates: list[str] = CERTIFICATES,
                      default: str = DEFAULT_CERTIFICATE,
                      prefix: str = "movie_rating_") -> list[Column]:
    """One-hot certificate columns by case-insensitive equality; NULL reads as
    ``default``. Spaces are not trimmed."""
    c = F.lower(F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(default)))
    return [(c == t.lower()).cast("int").alias(flag_name(prefix, t)) for t in certificates]


def genre_flag_names(genres: list[str] = GENRES, prefix: str = "genre_") -> list[str]:
    return [flag_name(prefix, g) for g in genres]


def certificate_flag_names(certificates: list[str] = CERTIFICATES,
                           prefix: str = "movie_rating_") -> list[str]:
    return [flag_name(prefix, t) for t in certificates]
