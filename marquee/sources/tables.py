"""Declared schemas of the source tables and a typed reader.

Reading with a declared schema avoids an inference pass and makes a drifting
file fail loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _D, _B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TITLE_FIELDS = [
    ("index", _L), ("tconst", _S), ("primaryTitle", _S), ("originalTitle", _S),
    ("startYear", _S), ("endYear", _S), ("runtimeMinutes", _I), ("numVotes", _D),
]

SCHEMAS: dict[str, T.StructType] = {
    "titles": _schema(*TITLE_FIELDS, ("label", _B)),
    "hidden_titles": _schema(*TITLE_FIELDS, ("split", _S)),
    "directing": _schema(("movie", _S), ("director", _S), ("rec", _L)),
    "writing": _schema(("movie", _S), ("writer", _S), ("rec", _L)),
    "catalogue": _schema(
        ("movie_id", _S), ("movie_name", _S), ("year", _S), ("certificate", _S),
        ("runtime", _S), ("genre", _S), ("rating", _D), ("description", _S),
        ("director", _S), ("director_id", _S), ("star", _S), ("star_id", _S),
        ("votes", _S), ("gross", _D), ("source_file", _S),
    ),
    "catalogue_files": _schema(("file_name", _S), ("category", _S), ("priority", _I)),
}

#: The person column of each credit table.
CREDIT_ROLES = {"directing": ("director", "director"), "writing": ("writer", "writer")}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one source table from ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy accessors for the six source tables under one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
