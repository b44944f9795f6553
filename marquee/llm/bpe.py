"""Byte-level byte-pair encoding and decoding over a published vocabulary.

A text is split into words by the vocabulary's own pattern. Within a word, a
priority queue holds the possible merges by rank, and the symbols form a
doubly linked list, so a merge touches only its neighbours; queue entries
whose symbols have changed since are skipped when they surface. Words repeat,
so each Python worker keeps the ids of words it has met, up to a fixed number.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How byte-level vocabularies split text into words before merging. White
#: space is the Unicode property, which leaves out the separators 1C to 1F.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: The same for texts of Latin letters, ASCII digits and common marks alone, which the
#: standard library splits several times faster.
LATIN = "A-Za-zªµºÀ-ÖØ-öø-\u02af"
LATIN_WORDS = re.compile(rf"'(?:s|t|re|ve|m|ll|d)| ?[{LATIN}]+| ?[0-9]+| ?[^\s{LATIN}0-9]+|\s+(?!\S)|\s+")
NOT_LATIN = re.compile("[^\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u02af\u2010-\u2027]")
#: Words whose ids a worker remembers, and the longest worth remembering.
REMEMBERED = 200_000
REMEMBERED_LENGTH = 40
#: Texts whose ids a worker holds before it hands them on.
TOGETHER = 256


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary:
    printable Latin-1 characters stand for themselves, the remaining bytes
    take the characters from 256 on in order."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Merges, ids and special tokens of one vocabulary file's JSON text."""

    def __init__(self, text: str):
        spec = json.loads(text)
        ids = spec["model"]["vocab"]
        symbols = byte_symbols()
        self.byte_ids = [0] * 256
        for symbol, byte in symbols.items():
            self.byte_ids[byte] = ids[symbol]
        self.merges = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[ids[left], ids[right]] = (rank << 32, ids[left + right])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile(
            "(" + "|".join(regex.escape(t) for t in sorted(self.special, key=len, reverse=True)) + ")"
        ) if self.special else None
        self.strings = {i: bytes(symbols[c] for c in token) for token, i in ids.items() if token not in self.special}
        self.strings |= {i: token.encode() for token, i in self.special.items()}
        every = [self.strings.get(i, b"") for i in range(max(self.strings) + 1)]
        self.letters = np.frombuffer(b"".join(every), np.uint8)
        self.sizes = np.array([len(x) for x in every])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.words = _WordIds(self.merge_word)

    def merge_word(self, word: str) -> tuple[int, ...]:
        """Ids of one word: always the lowest-ranked merge first, the leftmost
        of equal ranks. A queue entry is rank * 2^32 + position."""
        ids = [self.byte_ids[b] for b in word.encode()]
        end = len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end))
        merges, push, pop = self.merges, heapq.heappush, heapq.heappop
        queue = [merge[0] | i for i, pair in enumerate(zip(ids, ids[1:])) if (merge := merges.get(pair))]
        heapq.heapify(queue)
        ids.append(-1)
        while queue:
            entry = pop(queue)
            i = entry & 0xFFFFFFFF
            j = after[i]
            merge = merges.get((ids[i], ids[j])) if j <= end else None
            if not merge or merge[0] | i != entry:
                continue  # one of the two symbols has been merged meanwhile
            ids[i], ids[j] = merge[1], -1
            after[i] = k = after[j]
            before[k] = i
            if k < end and (merge := merges.get((ids[i], ids[k]))):
                push(queue, merge[0] | i)
            if (k := before[i]) >= 0 and (merge := merges.get((ids[k], ids[i]))):
                push(queue, merge[0] | k)
        return tuple([x for x in ids if x >= 0])

    def encode(self, text: str) -> list[int]:
        words = WORDS if NOT_LATIN.search(text) else LATIN_WORDS
        parts = self.special_pattern.split(text) if self.special_pattern else [text]
        out: list[int] = []
        for k, part in enumerate(parts):
            out.extend([self.special[part]] if k % 2 else
                       chain.from_iterable(map(self.words.__getitem__, words.findall(part))))
        return out

    def pieces(self) -> list[bytes]:
        """The strings of all ordinary tokens."""
        special = set(self.special.values())
        return [text for i, text in self.strings.items() if i not in special]

    def decode(self, ids: np.ndarray) -> str:
        """Vocabulary strings joined; bytes that form no character become the
        replacement character."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        at = np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(sizes.sum())
        return self.letters[at].tobytes().decode("utf-8", "replace")


class _WordIds(dict):
    """Ids by word, computed when first asked for. When half of the room is full, its
    words become the older half; those asked for again move back, the others go."""

    def __init__(self, merge: Callable[[str], tuple[int, ...]]):
        super().__init__()
        self.merge, self.older = merge, {}

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.older.get(word) or self.merge(word)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED // 2:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


def read_vocabulary(path: str | None = None) -> str:
    """JSON text of a vocabulary file, by default the 50k byte-level one in the
    folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def vocabulary(text: str) -> Vocabulary:
    """Kept per process, so tasks that follow each other share the words."""
    return Vocabulary(text)


class BytePairCodec:
    """Column functions that encode text to ids and decode ids to text.

    ``path`` is a vocabulary file of the tokenizers library (JSON); only the
    submitting process reads it. Missing texts and id lists stay missing, an
    empty text has no ids. Special tokens in a text become their own ids.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        spec = spark.sparkContext.broadcast(read_vocabulary(path))

        def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            known = vocabulary(spec.value)
            for batch in (b.slice(k, TOGETHER) for b in texts for k in range(0, max(len(b), 1), TOGETHER)):
                lists = [None if t is None else np.array(known.encode(t), dtype=np.int32)
                         for t in (x.as_py() for x in batch)]
                ends = np.cumsum([0, *(0 if x is None else len(x) for x in lists)])
                flat = np.concatenate([np.empty(0, np.int32), *(x for x in lists if x is not None)])
                yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat),
                                               mask=pa.array([x is None for x in lists]))

        def decode(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
            known = vocabulary(spec.value)
            for batch in (b.slice(k, TOGETHER) for b in lists for k in range(0, max(len(b), 1), TOGETHER)):
                yield pa.array((None if not x.is_valid else known.decode(x.values.to_numpy()) for x in batch),
                               pa.string())

        encode.__annotations__ = decode.__annotations__ = {
            "texts": Iterator[pa.Array], "lists": Iterator[pa.Array], "return": Iterator[pa.Array]}
        self._encode = F.arrow_udf(encode, "array<int>")
        self._decode = F.arrow_udf(decode, "string")

    def encode(self, text: Column) -> Column:
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        return self._decode(ids)
