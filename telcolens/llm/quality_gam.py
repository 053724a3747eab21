"""Document quality by a generalised additive model with pairwise interactions.

Each feature of a text falls into a bin, and every feature (and chosen pair of features) has a table of values by bin. A
document's score is the logistic of the sum of its table values, so each table shows what one feature does to the score.
The tables are learned by boosting shallow trees, one feature after the other, round after round.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcolens.llm.common import at_most, is_held_out
from telcolens.llm.words import WHITE_SPACE, byte_class, find_words, hash_words, text_bytes

FEATURES = (
    "log_words", "word_bytes", "distinct_words", "same_as_previous", "lines_per_word",
    "upper", "digits", "stops", "exclamations", "symbols", "bars", "beyond_ascii",
)
BYTE_FEATURES = {
    "upper": byte_class((0x41, 0x5A)),
    "digits": byte_class((0x30, 0x39)),
    "stops": byte_class((0x2C, 0x2C), (0x2E, 0x2E), (0x3A, 0x3B)),
    "exclamations": byte_class((0x21, 0x21), (0x3F, 0x3F)),
    "symbols": byte_class((0x23, 0x26), (0x2A, 0x2B), (0x3C, 0x3E), (0x40, 0x40), (0x5B, 0x60), (0x7B, 0x7B), (0x7D, 0x7E)),
    "bars": byte_class((0x7C, 0x7C)),
    "beyond_ascii": byte_class((0x80, 0xFF)),
}
FOLD_BINS = 8  # bins of a feature within a pair


class Additive(NamedTuple):
    """Bin edges and tables of a fitted model; `pairs` maps two features to their joint table."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of FEATURES for each whole text; an empty or null text has zeros."""
    words = find_words(texts, WHITE_SPACE, lower=False)
    codes = hash_words(words)
    _, offsets = text_bytes(texts)
    out = np.zeros((len(texts), len(FEATURES)))
    classes = np.stack(list(BYTE_FEATURES.values()), axis=1)
    for row, (low, high) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
        if high == low:
            continue
        own, n = codes[low:high], high - low
        size = int((words.ends[low:high] - words.starts[low:high]).sum())
        ordered = np.sort(own)
        bytes_seen = np.bincount(words.data[offsets[row] : offsets[row + 1]], minlength=256)
        out[row, :5] = (
            np.log1p(n), size / n, (1 + np.count_nonzero(ordered[1:] != ordered[:-1])) / n,
            np.count_nonzero(own[1:] == own[:-1]) / n, bytes_seen[10] / n,
        )
        out[row, 5:] = bytes_seen @ classes / size
    return out


def grow(gradient: np.ndarray, weight: np.ndarray, leaves: int = 3, calm: float = 5.0) -> np.ndarray:
    """Values by bin of a small regression tree over ordered bins, given each bin's summed gradient and weight."""
    parts = [(0, len(gradient))]
    worth = lambda g, w: g * g / (w + calm)
    for _ in range(leaves - 1):
        best = (1e-9, 0, 0)
        for k, (low, high) in enumerate(parts):
            if high - low > 1:
                g, w = np.cumsum(gradient[low:high]), np.cumsum(weight[low:high])
                gain = worth(g[:-1], w[:-1]) + worth(g[-1] - g[:-1], w[-1] - w[:-1]) - worth(g[-1], w[-1])
                best = max(best, (float(gain.max()), k, low + int(gain.argmax()) + 1))
        if not best[2]:
            break
        low, high = parts[best[1]]
        parts[best[1] : best[1] + 1] = [(low, best[2]), (best[2], high)]
    values = np.zeros(len(gradient))
    for low, high in parts:
        values[low:high] = gradient[low:high].sum() / (weight[low:high].sum() + calm)
    return values


def grow_pair(gradient: np.ndarray, weight: np.ndarray, calm: float = 5.0) -> tuple[float, np.ndarray]:
    """Gain and values of the best tree that cuts both axes of a joint table once."""
    corner = lambda x: np.cumsum(np.cumsum(x, axis=0), axis=1)
    g, w = corner(gradient), corner(weight)
    quarters = lambda c: (c[:-1, :-1], c[:-1, -1:] - c[:-1, :-1], c[-1:, :-1] - c[:-1, :-1], c[-1, -1] - c[:-1, -1:] - c[-1:, :-1] + c[:-1, :-1])
    gs, ws = quarters(g), quarters(w)
    gain = sum(a * a / (b + calm) for a, b in zip(gs, ws, strict=True))
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    a, b, c, d = (float(x[i, j] / (y[i, j] + calm)) for x, y in zip(gs, ws, strict=True))
    values = np.empty_like(gradient)
    values[: i + 1, : j + 1], values[: i + 1, j + 1 :], values[i + 1 :, : j + 1], values[i + 1 :, j + 1 :] = a, b, c, d
    return float(gain[i, j]), values


def bins_of(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, features[:, k], side="right") for k, e in enumerate(edges)], axis=1)


def fold(bins: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Coarse bins for joint tables."""
    return bins * FOLD_BINS // (len(edges) + 1)


def add_up(model: Additive, features: np.ndarray) -> np.ndarray:
    """Scores between 0 and 1: the logistic of each row's summed table values."""
    bins = bins_of(features, model.edges)
    total = np.full(len(features), model.base)
    for k, table in enumerate(model.tables):
        total += table[bins[:, k]]
    for (a, b), table in model.pairs.items():
        total += table[fold(bins[:, a], model.edges[a]), fold(bins[:, b], model.edges[b])]
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_additive(features: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 120, pairs: int = 6, rate: float = 0.15) -> Additive:
    """Boost one table per feature in turn, then joint tables for the pairs that explain most of what is left."""
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    n = features.shape[1]
    edges = [np.unique(np.quantile(features[:, k], np.linspace(0, 1, bins + 1)[1:-1])) if len(labels) else np.zeros(0) for k in range(n)]
    model = Additive(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges], {})
    if not len(labels):
        return model
    placed = bins_of(features, edges)
    total = np.full(len(labels), model.base)

    def slopes(which: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(which, labels - p, minlength=size), np.bincount(which, p * (1 - p), minlength=size)

    for _ in range(rounds):
        for k, table in enumerate(model.tables):
            step = rate * grow(*slopes(placed[:, k], len(table)))
            table += step
            total += step[placed[:, k]]
    joint = {}
    for a, b in combinations(range(n), 2):
        which = fold(placed[:, a], edges[a]) * FOLD_BINS + fold(placed[:, b], edges[b])
        joint[a, b] = grow_pair(*(x.reshape(FOLD_BINS, FOLD_BINS) for x in slopes(which, FOLD_BINS**2)))[0], which
    chosen = sorted(joint, key=lambda ab: -joint[ab][0])[:pairs]
    model.pairs.update({ab: np.zeros((FOLD_BINS, FOLD_BINS)) for ab in chosen})
    for _ in range(rounds // 2):
        for ab in chosen:
            which = joint[ab][1]
            step = rate * grow_pair(*(x.reshape(FOLD_BINS, FOLD_BINS) for x in slopes(which, FOLD_BINS**2)))[1]
            model.pairs[ab] += step
            total += step.ravel()[which]
    return model


def with_features(docs: DataFrame) -> DataFrame:
    """Add `features` (array of double, in the order of FEATURES), computed on whole texts."""

    @F.arrow_udf("array<double>")
    def compute(texts: pa.Array) -> pa.Array:
        rows = [r for at in range(0, len(texts), 500) for r in text_features(texts[at : at + 500]).tolist()]
        return pa.array(rows, pa.list_(pa.float64()))

    return docs.withColumn("features", compute(F.col("text")))


def fit(docs: DataFrame, labels: DataFrame, rows: int = 6_000) -> Additive:
    """Fit on at most about `rows` labelled documents (doc_id, quality 0 or 1) outside the held-out quarter."""
    known = labels.where(F.col("quality").isin(0, 1) & ~is_held_out("doc_id")).select("doc_id", "quality")
    sample = F.broadcast(at_most(known, "doc_id", rows))
    fitted = with_features(docs.select("doc_id", "text").join(sample, "doc_id")).select("features", "quality").collect()
    return fit_additive(np.array([r["features"] for r in fitted]).reshape(len(fitted), len(FEATURES)), np.array([r["quality"] for r in fitted], float))


def score_quality(docs: DataFrame, model: Additive, accept: float = 0.7) -> DataFrame:
    """Add score (0 to 1) and predicted (1 if the score is at least `accept`) for every whole text.

    Only the text is read. Null and empty texts are scored by their zero features. Columns of the same names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def rate(texts: pa.Array) -> pa.Array:
        parts = [add_up(shared.value, text_features(texts[at : at + 500])) for at in range(0, len(texts), 500)]
        return pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())

    scored = docs.drop("score", "predicted").withColumn("score", rate(F.col("text")))
    return scored.withColumn("predicted", (F.col("score") >= accept).cast("int"))
