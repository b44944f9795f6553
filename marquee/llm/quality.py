"""Text quality by support vectors on Naive Bayes features.

Each n-gram's indicator is scaled by the log ratio of its counts in good and
bad texts, then a linear model is fitted on hinge loss by dual coordinate
descent, and its margins are turned into probabilities on rows it hasn't seen.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm import inputs, linear

SPEC = linear.NgramSpec(orders=(1, 2, 3), bits=16, damping=0.5)


def log_count_ratios(rows: linear.Rows, label: np.ndarray) -> np.ndarray:
    good, bad = rows.counts(label == 1) + 1.0, rows.counts(label == 0) + 1.0
    return np.log(good / good.sum()) - np.log(bad / bad.sum())


def fit_hinge(xs: list[tuple[np.ndarray, np.ndarray]], sign: np.ndarray, width: int,
              cost: float = 1.0, rounds: int = 15, seed: int = 7) -> np.ndarray:
    """Weights that minimise |w|^2 / 2 + cost * sum of hinge losses. One dual
    variable per row is moved to its optimum at a time, in random order. Each
    row is (feature ids, values)."""
    w, dual, rng = np.zeros(width), np.zeros(len(xs)), np.random.default_rng(seed)
    norm = [v @ v for _, v in xs]
    for _ in range(rounds):
        for i in rng.permutation(len(xs)):
            ids, values = xs[i]
            if norm[i]:
                new = min(max(dual[i] - (sign[i] * (w[ids] @ values) - 1) / norm[i], 0.0), cost)
                if new != dual[i]:
                    w[ids] += (new - dual[i]) * sign[i] * values
                    dual[i] = new
    return w


def calibrate(margin: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve through weighted labels (Newton)."""
    a, b = 1.0, 0.0
    for _ in range(50):
        p = linear.sigmoid(a * margin + b)
        g, h = weight * (p - label), weight * p * (1 - p) + 1e-9
        hess = np.array([[(h * margin * margin).sum() + 1e-3, (h * margin).sum()], [(h * margin).sum(), h.sum() + 1e-3]])
        step = np.linalg.solve(hess, [(g * margin).sum() + 1e-3 * a, g.sum()])
        a, b = a - step[0], b - step[1]
        if abs(step).max() < 1e-6:
            break
    return a, b


def fit_part(rows: linear.Rows, label: np.ndarray, good_share: float) -> tuple[np.ndarray, float]:
    """Every fifth row calibrates, the others train."""
    kept = np.arange(len(label)) % 5 == 0
    ratio = log_count_ratios(rows, np.where(kept, -1, label))
    ends = np.cumsum(rows.n)
    xs = []
    for i, end in enumerate(ends):  # the last value is the constant term
        ids = rows.flat[end - rows.n[i] : end]
        xs.append((np.append(ids, rows.width), np.append(ratio[ids] * rows.scale[i], 1.0)))
    sign = np.where(label == 1, 1.0, -1.0)
    train = np.flatnonzero(~kept)
    w = fit_hinge([xs[i] for i in train], sign[train], rows.width + 1)
    weights = w[:-1] * ratio
    margin = rows.margins(weights) + w[-1]
    good = max((label[kept] == 1).mean(), 1e-9)
    weight = np.where(label == 1, good_share / good, (1 - good_share) / max(1 - good, 1e-9))
    a, b = calibrate(margin[kept], label[kept], weight[kept])
    return weights * a, w[-1] * a + b


def quality_model(texts: DataFrame, labels: DataFrame, per_class: int = 4000) -> np.ndarray:
    """Learns from (id, text) rows and their (id, label) rows, 1 for good.

    It learns from at most about ``per_class`` labelled texts of each class.
    Without texts of both classes every score is one half."""
    shares = labels.agg(F.avg("label")).first()[0]
    sample = inputs.sample_per_class(labels, "id", "label", per_class)
    rows = linear.feature_rows(texts.join(F.broadcast(sample), "id"), SPEC, parts=1)
    return linear.fit_parts(rows, SPEC, lambda r, y: fit_part(r, y, shares))


def quality_score(text: Column, model: np.ndarray) -> Column:
    """0 to 1, higher for better text; missing and empty texts score alike."""
    return linear.score(text, model, SPEC)
