"""External catalogue: source priority, link keys, numeric features,
deduplication and record linkage to titles without ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.flags import certificate_flags, genre_flags
from marquee.functions.text import count_items, first_int, normalize_key
from marquee.operators.integrity import row_code
from marquee.operators.titles import keep_best

#: Priority of rows from files missing in the file list: after all listed ones.
UNLISTED_PRIORITY = 17
LINK_KEYS = ["name_key", "runtime_min", "year_num"]


def with_priority(catalogue: DataFrame, files: DataFrame) -> DataFrame:
    """Adds each row's file priority (``UNLISTED_PRIORITY`` when unlisted)."""
    lookup = files.select(F.col("file_name").alias("source_file"), "priority")
    return (catalogue.join(lookup, "source_file", "left")
            .select(*catalogue.columns,
                    F.coalesce(F.col("priority"), F.lit(UNLISTED_PRIORITY)).alias("priority")))


def link_key_columns(name: str = "movie_name", runtime: str = "runtime", year: str = "year"):
    return [normalize_key(name).alias("name_key"), first_int(runtime).alias("runtime_min"),
            first_int(year).alias("year_num")]


def prepare_catalogue(catalogue: DataFrame) -> DataFrame:
    """Link keys and numeric features in one projection: normalized name,
    parsed runtime and year, cast size, gross and genre/certificate flags."""
    return catalogue.select(
        "movie_id", "source_file", *link_key_columns(),
        count_items("star").alias("cast_size"), "gross",
        *genre_flags("genre"), *certificate_flags("certificate"))


def key_winners(catalogue: DataFrame, files: DataFrame, keep: tuple[str, ...] | list[str] = ("movie_id", "source_file")) -> DataFrame:
    """One catalogue row per complete link key: the lowest priority, then the
    smallest id, then the smallest row. Returns the key, the row's ``keep`` columns
    and priority, and the number of candidates.

    Rows compete by priority, id and a code of all their columns, so long texts stay
    where they are. Nearly all ties are between equal rows. Only for keys where the
    codes of tied rows differ are whole rows compared."""
    keyed = with_priority(catalogue, files).select("*", *link_key_columns()).dropna(subset=LINK_KEYS)
    code = row_code(catalogue.columns)
    rank = lambda a, b, *rest: F.min(F.struct(F.col("priority").alias("p"), F.col("movie_id").alias("m"), a.alias("a"), b.alias("b"), *rest))
    # The largest code among the best rows is the smallest of the inverted ones.
    best = keyed.groupBy(*LINK_KEYS).agg(
        rank(code["a"], code["b"], F.struct(*keep, "priority").alias("row")).alias("best"),
        rank(F.bitwise_not(code["a"]), F.bitwise_not(code["b"])).alias("last"), F.count(F.lit(1)).alias("candidates"))
    tied = (F.col("best.a") != F.bitwise_not("last.a")) | (F.col("best.b") != F.bitwise_not("last.b"))
    contested = best.where(tied).select(*LINK_KEYS, F.col("best.p").alias("priority"), F.col("best.m").alias("movie_id"))
    settled = keyed.join(contested, [*LINK_KEYS, "priority", "movie_id"], "left_semi").groupBy(*LINK_KEYS).agg(
        F.min(F.struct(F.struct(*catalogue.columns).alias("whole"), F.struct(*keep, "priority").alias("row"))).alias("least"))
    return best.join(settled, LINK_KEYS, "left").withColumn("row", F.coalesce("least.row", "best.row")).select(
        *LINK_KEYS, "row.*", "candidates")


def link_titles(titles: DataFrame, winners: DataFrame, keep: list[str]) -> DataFrame:
    """Left-joins titles (with ``primaryTitle``, ``runtimeMinutes`` and a
    repaired ``year`` before imputation) to at most one catalogue row.

    ``winners`` is unique per link key, so every title survives exactly once;
    NULL key parts never match.
    """
    t = titles.select("*", normalize_key("primaryTitle").alias("__k1"),
                      F.col("runtimeMinutes").alias("__k2"), F.col("year").alias("__k3"))
    w = winners.select(F.col("name_key").alias("__k1"), F.col("runtime_min").alias("__k2"),
                       F.col("year_num").alias("__k3"), *keep, F.lit(1).alias("matched"))
    return (t.join(w, ["__k1", "__k2", "__k3"], "left")
            .withColumn("matched", F.coalesce(F.col("matched"), F.lit(0)))
            .drop("__k1", "__k2", "__k3"))


def dedup_cascade(catalogue: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merges all category files: the best row per id, then among those the
    best row per raw (name, runtime, year). Returns (pass 1, pass 2)."""
    ranked = with_priority(catalogue, files)
    order = [F.col("priority")]
    by_id = keep_best(ranked, ["movie_id"], order)
    by_name = keep_best(by_id, ["movie_name", "runtime", "year"], order)
    return by_id, by_name
