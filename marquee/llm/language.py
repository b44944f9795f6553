"""Language identification by unigram pieces, summed over all segmentations.

Every language has its own probabilities for the pieces of one published
vocabulary. A word can be cut into pieces in many ways; the forward algorithm
adds up the probability of all of them. A text's likelihood is the product
over its words, and the languages' likelihoods give the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm import inputs

LETTERS = regex.compile(r"\p{L}+")
UNKNOWN = "und"
#: Longer words are scored in stretches of so many bytes, so that no product
#: of probabilities leaves the range of floating-point numbers.
STRETCH = 40
#: Words whose likelihoods a worker remembers, and texts handled together.
REMEMBERED, TOGETHER = 300_000, 200


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters in lower case, each with the space that begins it."""
    return [f" {w}".encode("utf-8", "replace") for w in LETTERS.findall((text or "").lower())]


def stretches(word: bytes) -> Iterator[bytes]:
    return (word[k : k + STRETCH] for k in range(0, len(word), STRETCH))


def learn_pieces(words: dict[bytes, int], pieces: dict[bytes, int], rounds: int = 2, least: float = 0.1) -> np.ndarray:
    """Piece probabilities of one language from its counted words.

    All pieces start equal; each round adds up how often every piece is
    expected to be used (forward and backward sums over all segmentations).
    ``least`` is added to every count, so that no piece is impossible."""
    longest = max(map(len, pieces))
    p = np.full(len(pieces), 1 / len(pieces))
    for _ in range(rounds):
        used, known = np.full(len(pieces), least), p.tolist()
        for word, count in words.items():
            for part in stretches(word):
                n = len(part)
                cuts = [(i, j, pieces[part[i:j]]) for j in range(1, n + 1)
                        for i in range(max(0, j - longest), j) if part[i:j] in pieces]
                ahead, behind = [1.0] + [0.0] * n, [0.0] * n + [1.0]
                for i, j, k in cuts:
                    ahead[j] += ahead[i] * known[k]
                for i, j, k in sorted(cuts, reverse=True):
                    behind[i] += behind[j] * known[k]
                for i, j, k in cuts:
                    used[k] += count * ahead[i] * known[k] * behind[j] / ahead[n]
        p = used / used.sum()
    return p


class Likelihoods:
    """Log-likelihoods per language of texts, by words that are remembered."""

    def __init__(self, pieces: dict[bytes, int], probabilities: np.ndarray):
        self.pieces, self.probabilities = pieces, probabilities.T
        self.longest = max(map(len, pieces))
        self.forget()

    def forget(self) -> None:
        self.at: dict[bytes, int] = {}
        self.rows = np.empty((0, self.probabilities.shape[1]))

    def forward(self, words: list[bytes]) -> np.ndarray:
        """Log-probability of each word in every language, over all
        segmentations. All words advance together, one byte at a time."""
        owner, parts = zip(*((k, part) for k, word in enumerate(words) for part in stretches(word)))
        find, cuts = self.pieces.get, [([], [], []) for _ in range(STRETCH + 1)]
        for row, part in enumerate(parts):
            for end in range(1, len(part) + 1):
                rows, starts, ids = cuts[end]
                for start in range(max(0, end - self.longest), end):
                    if (piece := find(part[start:end])) is not None:
                        rows.append(row)
                        starts.append(start)
                        ids.append(piece)
        sums = np.ones((len(parts), STRETCH + 1, self.rows.shape[1]))
        for end, (rows, starts, ids) in enumerate(cuts):
            if rows:
                first = np.flatnonzero(np.diff(rows, prepend=-1))
                sums[np.array(rows)[first], end] = np.add.reduceat(sums[rows, starts] * self.probabilities[ids], first)
        logs = np.zeros((len(words), sums.shape[2]))
        np.add.at(logs, list(owner), np.log(sums[np.arange(len(parts)), [len(p) for p in parts]]))
        return logs

    def of(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """Each text's log-likelihoods; None without letters."""
        if len(self.at) > REMEMBERED:
            self.forget()
        words = [words_of(t) for t in texts]
        new = list({w: None for own in words for w in own if w not in self.at})
        for k in range(0, len(new), 4096):
            some = new[k : k + 4096]
            self.at.update(zip(some, range(len(self.at), len(self.at) + len(some))))
            self.rows = np.concatenate([self.rows, self.forward(some)])
        rows = [np.fromiter(map(self.at.__getitem__, own), np.int64, len(own)) for own in words]
        return [self.rows[at].sum(axis=0) if len(at) else None for at in rows]


class LanguageModel:
    """Piece probabilities per language, learned from labelled texts."""

    def __init__(self, languages: list[str], pieces: dict[bytes, int], probabilities: np.ndarray):
        self.languages, self.pieces, self.probabilities = languages, pieces, probabilities

    @classmethod
    def learn(cls, texts: DataFrame, strings: list[bytes], per_language: int = 500) -> LanguageModel:
        """From (id, text, lang) rows; rows without a language are left out.

        ``strings`` are the vocabulary's pieces. About ``per_language`` texts
        of each language are learned from, each language in its own task."""
        pieces = {piece: k for k, piece in enumerate(sorted({*strings, *(bytes([b]) for b in range(256))}))}

        def fit(rows: pd.DataFrame) -> pd.DataFrame:
            counts: dict[bytes, int] = {}
            for text in rows["text"]:
                for word in words_of(text):
                    counts[word] = counts.get(word, 0) + 1
            return pd.DataFrame({"lang": [rows["lang"].iloc[0]], "p": [learn_pieces(counts, pieces).tobytes()]})

        labelled = texts.where("lang is not null")
        sample = inputs.sample_per_class(labelled.select("id", "lang"), "id", "lang", per_language)
        rows = labelled.select("id", "text").join(F.broadcast(sample), "id")
        found = sorted(rows.groupBy("lang").applyInPandas(fit, "lang string, p binary").collect())
        return cls([r.lang for r in found], pieces, np.array([np.frombuffer(r.p) for r in found]))

    def predict(self, text: Column) -> Column:
        """(lang, score): the likeliest language and its probability, all being
        equally likely beforehand; ``und`` and 0 for missing texts, texts
        without letters and models without languages."""
        languages, pieces, probabilities = self.languages, self.pieces, self.probabilities

        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            known = Likelihoods(pieces, probabilities) if languages else None
            for batch in batches:
                found, logs_of = [], [None] * len(batch)
                for k in range(0, len(batch) if languages else 0, TOGETHER):
                    logs_of[k : k + TOGETHER] = known.of(batch[k : k + TOGETHER].to_pylist())
                for logs in logs_of:
                    if logs is None:
                        found.append((UNKNOWN, 0.0))
                    else:
                        best = int(logs.argmax())
                        found.append((languages[best], float(1 / np.exp(logs - logs[best]).sum())))
                yield pa.StructArray.from_arrays(
                    [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                    ["lang", "score"])

        predict.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
        return F.arrow_udf(predict, "lang string, score double")(text)
