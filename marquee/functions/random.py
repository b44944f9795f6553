"""Repeatable per-key randomness.

``rand(seed)`` depends on how rows are partitioned, so a rerun on another
cluster layout draws other numbers. Here a draw is a pure function of a seed
and key columns: the first 8 hex digits of ``md5("seed:key...")`` read as an
unsigned 32-bit integer and scaled to [0, 1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_uniform(seed: int, *keys: Column | str) -> Column:
    """Uniform value in [0, 1) determined only by ``seed`` and ``keys``."""
    parts = [F.lit(str(seed))] + [F.col(k) if isinstance(k, str) else k for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / float(2**32)
