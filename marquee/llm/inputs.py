"""Reading corpus tables, assigning folds and drawing bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Resolution of the hash draw in :func:`sample_per_class`.
DRAW_STEPS = 1 << 30


def read(spark: SparkSession, base: str, table: str) -> DataFrame:
    """One corpus table stored as ``<base>/<table>.parquet`` (file or folder)."""
    return spark.read.parquet(f"{base.rstrip('/')}/{table}.parquet")


def fold(key: str, folds: int) -> Column:
    """Fold 0 .. folds-1 of a row: CRC-32 of its key as text. It depends on
    nothing else, so a row stays in its fold however the data is dealt."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def clear_labels(labels: DataFrame, key: str, label: str) -> DataFrame:
    """One row per key with ``label`` 0 or 1. Missing labels are left out; of
    contradicting labels of one key the higher counts."""
    return (labels.where(F.col(label).isNotNull()).groupBy(key)
            .agg(F.max(F.col(label).cast("int")).alias(label)))


def sample_per_class(rows: DataFrame, key: str, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each class (all, if it has fewer), the same
    ones on every run: a row is taken when the hash of its key falls below the
    class's share. One small count per class decides the shares; nothing is
    sorted or gathered. Classes must be few, as labels and languages are."""
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect() if r[0] is not None}
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(DRAW_STEPS))
    taken = F.lit(False)
    for value, n in sorted(counts.items()):
        taken = taken | ((F.col(label) == F.lit(value)) & (draw < int(min(1.0, per_class / n) * DRAW_STEPS)))
    return rows.where(taken)
