"""Token counts of whole texts, with huge ones encoded in pieces.

A text of normal length is encoded at once. A longer one is cut into chunks that
overlap, which different tasks encode. Where two chunks overlap, both encodings
are cut at one boundary: a place that no word spans, whatever is around it, and
at which a token begins in both. From there on, both have the same tokens, so
the counts on either side add up to that of the whole text. If an overlap has no
such place, the text is cut anew with longer chunks and overlaps.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.bpe import byte_symbols, read_vocabulary
from marquee.session import shared_dir

#: How the vocabulary splits text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Places inside a text that no word spans: before white space, and between a mark
#: other than an apostrophe and a letter or digit. White space is the Unicode property.
BREAKS = regex.compile(r"(?<=\P{White_Space})(?=\p{White_Space})|(?<=[^\p{White_Space}\p{L}\p{N}'])(?=[\p{L}\p{N}])")
#: Characters of a chunk, and those that it shares with the next one.
CHUNK, OVERLAP = 1 << 15, 1 << 8
#: Factor by which both grow when an overlap has no common boundary.
GROWTH = 8

_MARKS = "map<int, int>"


class TokenCounter:
    """Counts tokens as the tokenizers library does for a byte-level vocabulary
    file (given as its JSON text). Special tokens in a text count as one."""

    def __init__(self, text: str):
        spec, symbols = json.loads(text), byte_symbols()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(symbols.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in self.special}
        self.encoding = tiktoken.Encoding("own", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=self.special)
        self.lengths = np.zeros(max(*ranks.values(), *self.special.values(), 0) + 1, np.int64)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.lengths[i] = len(token)
        #: Cut short, a special token reads as words, so that boundaries this close
        #: to a chunk's end aren't proven.
        self.guard = max(map(len, self.special), default=0)

    def ids(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all")

    def count(self, text: str) -> int:
        return len(self.ids(text))

    def chunk(self, text: str, head: int, tail: int) -> tuple[int, dict[int, int], dict[int, int]]:
        """Tokens of a chunk, and the tokens before each boundary among its first
        ``head`` and last ``tail`` characters, by place within these."""
        ends = np.cumsum(self.lengths[self.ids(text)])

        def before(start: int, end: int) -> dict[int, int]:
            at = [m.start() for m in BREAKS.finditer(text, start, end)]
            places = len(text[:start].encode()) + np.array([len(text[start:a].encode()) for a in at], np.int64)
            tokens = np.searchsorted(ends, places)
            there = ends[np.minimum(tokens, len(ends) - 1)] == places if at else []
            return {a - start: int(n) + 1 for a, n, whole in zip(at, tokens, there) if whole}

        return len(ends), before(0, head) if head else {}, before(len(text) - tail, len(text) - self.guard) if tail else {}


@lru_cache(maxsize=2)
def counter(text: str) -> TokenCounter:
    """Kept per process."""
    return TokenCounter(text)


def count_tokens(documents: DataFrame, path: str | None = None, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """(id, n_bytes, n_tokens) for every (id, text) row.

    ``path`` is a byte-level vocabulary file, by default the one that TOKENIZER_DIR
    leads to. A missing text counts as empty. Ids may repeat or be missing."""
    spark = documents.sparkSession
    spec = spark.sparkContext.broadcast(read_vocabulary(path))

    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = counter(spec.value)
        for batch in batches:
            yield pa.array((known.count(t.as_py() or "") for t in batch), pa.int64())

    counts.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    rows = documents.select("id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    is_long = F.coalesce(F.char_length("text") > chunk, F.lit(False))
    short = rows.where(~is_long).select("id", "n_bytes", F.arrow_udf(counts, "bigint")("text").alias("n_tokens"))
    # Equal long texts are encoded once.
    long = rows.where(is_long).withColumn("code", F.sha2("text", 256))
    found = _count_long(spark, long.select("code", "text"), spec, chunk, overlap)
    return short.unionByName(long.select("id", "n_bytes", "code").join(found, "code").drop("code"))


def _count_long(spark: SparkSession, texts: DataFrame, spec, chunk: int, overlap: int) -> DataFrame:
    """(code, n_tokens) of long texts. Each round takes those that are still open."""
    shared_dir(spark)
    done = []
    while True:
        tried = _count_chunks(texts, spec, chunk, overlap).checkpoint()
        done.append(tried.where("n_tokens is not null"))
        left = tried.where("n_tokens is null").select("code")
        if left.isEmpty():
            break
        texts = texts.join(left, "code", "left_semi")
        chunk, overlap = chunk * GROWTH, overlap * GROWTH
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    return found


def _count_chunks(texts: DataFrame, spec, chunk: int, overlap: int) -> DataFrame:
    """(code, n_tokens), missing where two chunks have no common boundary."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for code, text in zip(batch.column("code"), batch.column("text")):
                text = text.as_py()
                starts = range(0, max(len(text) - overlap, 1), chunk)
                yield pa.RecordBatch.from_pydict({
                    "code": [code.as_py()] * len(starts), "part": list(starts), "is_last": [s == starts[-1] for s in starts],
                    "piece": [text[s : s + chunk + overlap] for s in starts]},
                    pa.schema([("code", pa.string()), ("part", pa.int64()), ("is_last", pa.bool_()), ("piece", pa.string())]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = counter(spec.value)
        for batch in batches:
            found = [known.chunk(piece.as_py(), overlap if part.as_py() else 0, 0 if last.as_py() else overlap)
                     for part, last, piece in zip(batch.column("part"), batch.column("is_last"), batch.column("piece"))]
            marks = pa.map_(pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("code"), batch.column("part"), batch.column("is_last"), pa.array([n for n, _, _ in found], pa.int64()),
                 pa.array([list(h.items()) for _, h, _ in found], marks), pa.array([list(t.items()) for _, _, t in found], marks)],
                ["code", "part", "is_last", "tokens", "head", "tail"])

    pieces = texts.mapInArrow(cut, "code string, part bigint, is_last boolean, piece string").groupBy("code", "part").agg(
        F.first("is_last").alias("is_last"), F.first("piece").alias("piece"))
    encoded = pieces.mapInArrow(encode, f"code string, part bigint, is_last boolean, tokens bigint, head {_MARKS}, tail {_MARKS}")
    # A chunk's tail lies over the next one's head; the last chunk counts to its end.
    sides = encoded.select("code", F.explode(F.array(
        F.struct((F.col("part") + chunk).alias("seam"), F.col("tail").alias("left"), F.lit(None).cast(_MARKS).alias("right"),
                 F.when(F.col("is_last"), F.col("tokens")).alias("rest")),
        F.struct(F.col("part").alias("seam"), F.lit(None).cast(_MARKS).alias("left"), F.col("head").alias("right"),
                 F.lit(None).cast("bigint").alias("rest")))).alias("s")).select("code", "s.*").where("seam > 0")
    seams = sides.groupBy("code", "seam").agg(
        F.first("left", True).alias("left"), F.first("right", True).alias("right"), F.first("rest", True).alias("rest"))
    place = F.array_min(F.array_intersect(F.map_keys("left"), F.map_keys("right")))
    seams = seams.withColumn("place", place).withColumn(
        "tokens", F.coalesce("rest", F.try_element_at("left", F.col("place")) - F.try_element_at("right", F.col("place"))))
    return seams.groupBy("code").agg(F.when(F.count("*") == F.count("tokens"), F.sum("tokens")).alias("n_tokens"))
