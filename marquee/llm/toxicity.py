"""Toxicity from confirmed examples and unlabelled text.

Nobody confirms that a text is harmless, so the negative part of the risk is
estimated from unlabelled text minus the share that its toxic texts would
add. Where a batch drives that estimate below zero, the model has begun to
learn the unlabelled toxic texts by heart, and the step goes the other way.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm import inputs, linear

SPEC = linear.NgramSpec(orders=(5,), bits=18, lower=True)
#: An n-gram is a feature when this many examples hold it and it is this much
#: (in natural logs) more frequent in examples than in unlabelled text.
LEAST_EXAMPLES, LEAST_RATIO = 10, 1.3


def log_ratio(held: np.ndarray, free: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """How much more frequent features are in examples, from the rows that hold them."""
    return np.log((held + 1) / (toxic.sum() + 2)) - np.log((free + 1) / ((~toxic).sum() + 2))


def telling_features(ids: list[np.ndarray], confirmed: np.ndarray) -> np.ndarray:
    toxic = confirmed == 1
    held, free = (linear.holders([x for x, t in zip(ids, toxic) if t == side], 1 << SPEC.bits) for side in (True, False))
    return (held >= LEAST_EXAMPLES) & (log_ratio(held, free, toxic) >= LEAST_RATIO)


def fit_part(rows: linear.Rows, confirmed: np.ndarray, prior: float,
             rounds: int = 30, batch: int = 256, rate: float = 0.1, seed: int = 7) -> tuple[np.ndarray, float]:
    """Minimises the non-negative risk with logistic loss by adaptive steps.
    ``prior`` is the share of toxic texts among the unlabelled. The rows hold telling
    features alone."""
    toxic = confirmed == 1
    ratio = log_ratio(rows.counts(toxic), rows.counts(~toxic), toxic)
    kept = np.unique(rows.flat)  # the fit works on these alone
    rows.flat, ratio = np.searchsorted(kept, rows.flat), ratio[kept]
    starts = np.searchsorted(rows.row, np.arange(len(toxic) + 1))
    w, b = np.zeros(len(kept)), np.log(prior / (1 - prior))
    past, past_b, rng = np.full(len(kept), 1e-4), 1e-4, np.random.default_rng(seed)
    for _ in range(rounds):
        order = rng.permutation(len(toxic))
        for k in range(0, len(order), batch):
            at = order[k : k + batch]
            n = starts[at + 1] - starts[at]
            own = np.repeat(np.arange(len(at)), n)
            flat = rows.flat[np.repeat(starts[at] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            margin = np.bincount(own, (w * ratio)[flat], len(at)) + b
            p, pos = linear.sigmoid(margin), toxic[at]
            if pos.all() or not pos.any():
                continue
            share_pos, share_free = prior * pos / pos.sum(), ~pos / (~pos).sum()
            as_clean = np.logaddexp(0, margin)
            negative = ((share_free - share_pos) * as_clean).sum()
            error = (share_free - share_pos) * p  # of the negative part
            error = error - share_pos * (1 - p) if negative >= 0 else -error
            g, gb = np.bincount(flat, error[own], len(kept)) * ratio, error.sum()
            past, past_b = past + g * g, past_b + gb * gb
            w, b = w - rate * g / np.sqrt(past), b - rate * gb / np.sqrt(past_b)
    weights = np.zeros(rows.width)
    weights[kept] = w * ratio
    return weights, b


def toxicity_model(texts: DataFrame, labels: DataFrame, confirmed: int = 6000, unlabelled: int = 18000,
                   parts: int = 3) -> np.ndarray:
    """Learns from (id, text) rows and the (id, label) rows, 1 for toxic.

    At most about ``confirmed`` toxic examples and ``unlabelled`` other texts,
    whatever their label, are learned from: ``parts`` classifiers each take all
    examples and their own part of the others, and are averaged. The share of
    toxic texts is taken from the labels. Without toxic examples every score is
    one half."""
    prior = labels.agg(F.avg("label")).first()[0]
    examples = inputs.sample_per_class(labels.where("label = 1"), "id", "label", confirmed)
    others = inputs.sample_per_class(texts.select("id", F.lit(0).alias("label")), "id", "label", unlabelled)
    rows = linear.feature_rows(texts.join(F.broadcast(examples.unionByName(others)), "id"), SPEC, parts)
    rows = rows.withColumn("part", F.explode(F.when(F.col("label") == 1, F.sequence(F.lit(0), F.lit(parts - 1)))
                                             .otherwise(F.array(F.col("part").cast("int")))))
    return linear.fit_parts(rows, SPEC, lambda r, y: fit_part(r, y, min(max(prior, 1e-3), 0.999)), telling_features)


def toxicity_score(text: Column, model: np.ndarray) -> Column:
    """0 to 1, higher for more toxic text; missing and empty texts score alike."""
    return linear.score(text, model, SPEC)
