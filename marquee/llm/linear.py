"""Linear text classifiers over hashed n-grams: samples, distributed fits and
scores. The learning methods are in the modules that use this one."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.ngrams import ngram_ids

#: Rows whose features are counted at a time.
TOGETHER = 256


@dataclass(frozen=True)
class NgramSpec:
    """Which n-grams are features, and how a text's length counts: the sum of
    its features' weights is divided by their number to the power ``damping``."""

    orders: tuple[int, ...]
    bits: int
    lower: bool = False
    damping: float = 0.0

    def ids(self, text: str | None) -> np.ndarray:
        return ngram_ids(text, self.orders, self.bits, self.lower)

    def scale(self, n: np.ndarray | int) -> np.ndarray:
        return np.maximum(n, 1) ** -self.damping


class Rows:
    """Feature ids of many texts, end to end, with what sums over them need."""

    def __init__(self, ids: list[np.ndarray], spec: NgramSpec):
        self.n = np.array([len(x) for x in ids])
        self.flat = np.concatenate([np.empty(0, np.int64), *ids]).astype(np.int64)
        self.row = np.repeat(np.arange(len(ids)), self.n)
        self.scale = spec.scale(self.n)
        self.width = 1 << spec.bits

    def counts(self, rows: np.ndarray) -> np.ndarray:
        """In how many of the marked rows each feature occurs."""
        return np.bincount(self.flat[rows[self.row]], minlength=self.width)

    def margins(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.flat], len(self.n)) * self.scale

    def back(self, errors: np.ndarray) -> np.ndarray:
        """The gradient of the weights from that of the margins."""
        return np.bincount(self.flat, (errors * self.scale)[self.row], self.width)


def feature_rows(texts: DataFrame, spec: NgramSpec, parts: int) -> DataFrame:
    """``label``, feature ids and a part 0 .. parts-1 for (id, text, label) rows."""

    @F.arrow_udf("array<int>")
    def ids(text: pa.Array) -> pa.Array:
        return pa.array((spec.ids(t.as_py()) for t in text), pa.list_(pa.int32()))

    return texts.select("label", ids("text").alias("ids"),
                        F.pmod(F.xxhash64("id", F.lit("part")), F.lit(parts)).alias("part"))


def holders(ids: list[np.ndarray], width: int) -> np.ndarray:
    """In how many rows each feature occurs, counted a few rows at a time."""
    counts = np.zeros(width, np.int64)
    for k in range(0, len(ids), TOGETHER):
        counts += np.bincount(np.concatenate(ids[k : k + TOGETHER]), minlength=width)
    return counts


def fit_parts(rows: DataFrame, spec: NgramSpec, fit: Callable[[Rows, np.ndarray], tuple[np.ndarray, float]],
              choose: Callable[[list[np.ndarray], np.ndarray], np.ndarray] | None = None) -> np.ndarray:
    """Fits one classifier per part, each in its own task, and averages them.
    Returns the weights with the intercept at the end. ``fit`` gets the rows
    and their labels; a part it can't learn from (one class only) is skipped.
    ``choose`` marks the features to learn from, so that only they are held."""

    def one(part: pd.DataFrame) -> pd.DataFrame:
        order = np.lexsort((part["ids"].map(lambda x: hash(x.tobytes())), part["label"]))
        part = part.iloc[order]
        label = part["label"].to_numpy()
        if len(set(label)) < 2:
            return pd.DataFrame({"model": []})
        ids = list(part["ids"])
        if choose:
            chosen = choose(ids, label)
            ids = [x[chosen[x]] for x in ids]
        weights, intercept = fit(Rows(ids, spec), label)
        return pd.DataFrame({"model": [np.append(weights, intercept).astype(np.float32).tobytes()]})

    models = [np.frombuffer(r.model, np.float32) for r in rows.groupBy("part").applyInPandas(one, "model binary").collect()]
    return np.mean(models, axis=0) if models else np.zeros((1 << spec.bits) + 1, np.float32)


def score(text: Column, model: np.ndarray, spec: NgramSpec) -> Column:
    """Probability of class 1 for every text; a missing one scores as empty."""

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            margins = np.empty(len(batch))
            for i, t in enumerate(batch):
                ids = spec.ids(t.as_py())
                margins[i] = model[ids].sum(dtype=float) * spec.scale(len(ids)) + model[-1]
            yield pa.array(sigmoid(margins))

    scores.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(scores, "double")(text)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))
