"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text word by word (long words in parts), gives every byte position a probability for each language,
and averages these over the whole document. It is trained here in numpy by backpropagation through time. Equal words give
equal positions, so a batch of documents runs each of its distinct words once and weighs it by its count.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcolens.llm.common import is_held_out, sample_hash, sample_limit
from telcolens.llm.expressions import let, words_of
from telcolens.llm.words import WHITE_SPACE, Words, find_words, hash_words

UNKNOWN = "und"
WORD_BYTES = 24  # longer words are read in parts of this length
PAD = 256
TILE = 4096


class Direction(NamedTuple):
    """Weights of one reading direction: input table by byte, recurrent weights for update, reset and candidate state."""

    inputs: np.ndarray  # 257 x 3h
    recurrent: np.ndarray  # h x 3h


class Network(NamedTuple):
    languages: list[str]
    forward: Direction
    backward: Direction
    output: np.ndarray  # 2h x languages
    bias: np.ndarray


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def run_direction(way: Direction, symbols: np.ndarray, keep: bool = False):
    """States after each position of `symbols` (positions x words); a padded position leaves the state as it is."""
    h = way.recurrent.shape[0]
    state = np.zeros((symbols.shape[1], h), np.float32)
    states, trace = [], []
    for row in symbols:
        x = way.inputs[row]
        gates = sigmoid(x[:, : 2 * h] + state @ way.recurrent[:, : 2 * h])
        update, reset = gates[:, :h], gates[:, h:]
        candidate = np.tanh(x[:, 2 * h :] + (reset * state) @ way.recurrent[:, 2 * h :])
        live = (row != PAD)[:, None]
        after = np.where(live, state + update * (candidate - state), state)
        if keep:
            trace.append((row, live, state, update, reset, candidate))
        state = after
        states.append(state)
    return states, trace


def back_direction(way: Direction, trace: list, slopes: list[np.ndarray]) -> Direction:
    """Gradients of one direction, from the slope of the loss at each of its states, last position first."""
    h = way.recurrent.shape[0]
    inputs, recurrent = np.zeros_like(way.inputs), np.zeros_like(way.recurrent)
    carried = np.zeros_like(slopes[0])
    for (row, live, state, update, reset, candidate), slope in zip(reversed(trace), reversed(slopes), strict=True):
        total = carried + slope
        here = np.where(live, total, 0)
        d_candidate = here * update * (1 - candidate**2)
        d_update = here * (candidate - state) * update * (1 - update)
        d_held = d_candidate @ way.recurrent[:, 2 * h :].T
        d_reset = d_held * state * reset * (1 - reset)
        d_gates = np.concatenate([d_update, d_reset], axis=1)
        carried = total - here * update + d_gates @ way.recurrent[:, : 2 * h].T + d_held * reset
        recurrent[:, : 2 * h] += state.T @ d_gates
        recurrent[:, 2 * h :] += (reset * state).T @ d_candidate
        np.add.at(inputs, row, np.concatenate([d_gates, d_candidate], axis=1))
    return Direction(inputs, recurrent)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def position_probabilities(net: Network, symbols: np.ndarray) -> list[np.ndarray]:
    """Language probabilities at each position (positions x words)."""
    ahead, _ = run_direction(net.forward, symbols)
    back, _ = run_direction(net.backward, symbols[::-1])
    h = len(net.output) // 2
    return [softmax(a @ net.output[:h] + b @ net.output[h:] + net.bias) for a, b in zip(ahead, reversed(back), strict=True)]


def word_symbols(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Bytes of words as columns, padded below; no word may be longer than WORD_BYTES."""
    at = np.arange(int((ends - starts).max(initial=0)))[:, None] + starts[None]
    return np.where(at < ends[None], data[np.minimum(at, max(0, len(data) - 1))], PAD)


def in_parts(words: Words) -> Words:
    """The same words with those beyond WORD_BYTES cut into parts."""
    sizes = words.ends - words.starts
    parts = np.maximum(1, -(-sizes // WORD_BYTES))
    if not len(parts) or parts.max() == 1:
        return words
    first = np.cumsum(parts) - parts
    nth = np.arange(parts.sum()) - np.repeat(first, parts)
    starts = np.repeat(words.starts, parts) + nth * WORD_BYTES
    ends = np.minimum(starts + WORD_BYTES, np.repeat(words.ends, parts))
    return Words(words.data, starts, ends, np.append(first, parts.sum())[words.bounds])


def train_network(texts: list[str], labels: list[str], hidden: int = 12, steps: int = 260, batch: int = 384, seed: int = 7) -> Network:
    """Fit the network to words of labelled texts; every position of a word carries its text's language."""
    languages = sorted(set(labels))
    random = np.random.default_rng(seed)
    words = in_parts(find_words(pa.array(texts, pa.string()), WHITE_SPACE, lower=False))
    target = np.repeat([languages.index(x) for x in labels], np.diff(words.bounds))
    by_language = [np.flatnonzero(target == k) for k in range(len(languages))]
    shape = lambda *n: (random.standard_normal(n) * 0.3).astype(np.float32)
    weights = [shape(257, 3 * hidden), shape(hidden, 3 * hidden), shape(257, 3 * hidden), shape(hidden, 3 * hidden), shape(2 * hidden, len(languages)), np.zeros(len(languages), np.float32)]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    usable = [w for w in by_language if len(w)]
    for step in range(1, steps + 1 if usable else 1):
        chosen = np.concatenate([random.choice(w, batch // len(usable) + 1) for w in usable])
        symbols = word_symbols(words.data, words.starts[chosen], words.ends[chosen])
        ahead_way, back_way = Direction(*weights[:2]), Direction(*weights[2:4])
        ahead, ahead_trace = run_direction(ahead_way, symbols, keep=True)
        back, back_trace = run_direction(back_way, symbols[::-1], keep=True)
        truth = np.eye(len(languages), dtype=np.float32)[target[chosen]]
        count = np.float32((symbols != PAD).sum())
        output, bias = np.zeros_like(weights[4]), np.zeros_like(weights[5])
        ahead_slopes, back_slopes = [], []
        for row, a, b in zip(symbols, ahead, reversed(back), strict=True):
            error = np.where((row != PAD)[:, None], softmax(a @ weights[4][:hidden] + b @ weights[4][hidden:] + weights[5]) - truth, 0) / count
            output += np.concatenate([a.T @ error, b.T @ error])
            bias += error.sum(axis=0)
            both = error @ weights[4].T
            ahead_slopes.append(both[:, :hidden])
            back_slopes.append(both[:, hidden:])
        slopes = [*back_direction(ahead_way, ahead_trace, ahead_slopes), *back_direction(back_way, back_trace, back_slopes[::-1]), output, bias]
        rate = 0.03 * min(1, step / 20) * (1 - 0.9 * step / steps)
        for k, slope in enumerate(slopes):
            means[k] += 0.1 * (slope - means[k])
            squares[k] += 0.01 * (slope**2 - squares[k])
            weights[k] = weights[k] - np.float32(rate) * (means[k] / (1 - 0.9**step)) / (np.sqrt(squares[k] / (1 - 0.99**step)) + 1e-8)
    return Network(languages, Direction(*weights[:2]), Direction(*weights[2:4]), weights[4], weights[5])


def document_probabilities(net: Network, texts: pa.Array) -> np.ndarray:
    """Mean of the position probabilities of each whole text; zeros for a text without words."""
    words = in_parts(find_words(texts, WHITE_SPACE, lower=False))
    totals = np.zeros((len(texts), len(net.languages) + 1))
    if not len(words.starts):
        return totals[:, :-1]
    _, first, which = np.unique(hash_words(words), return_index=True, return_inverse=True)
    sums = np.empty((len(first), len(net.languages) + 1))  # last: number of positions
    order = first[np.argsort(words.ends[first] - words.starts[first], kind="stable")]
    place = np.empty(len(words.starts), np.int64)
    place[order] = np.arange(len(order))
    for at in range(0, len(order), TILE):
        chosen = order[at : at + TILE]
        symbols = word_symbols(words.data, words.starts[chosen], words.ends[chosen])
        live = symbols != PAD
        sums[at : at + TILE, :-1] = sum(p * x[:, None] for p, x in zip(position_probabilities(net, symbols), live, strict=True))
        sums[at : at + TILE, -1] = live.sum(axis=0)
    filled = np.flatnonzero(np.diff(words.bounds))
    totals[filled] = np.add.reduceat(sums[place[first][which]], words.bounds[filled], axis=0)
    return totals[:, :-1] / np.maximum(totals[:, -1:], 1)


def fit(docs: DataFrame, texts_per_language: int = 300, words_per_text: int = 4_000) -> Network:
    """Train on at most about `texts_per_language` labelled documents of each language, and `words_per_text` words of each.

    A longer text gives words at equal distances from all over it.

    Learns only from text and lang, and only from documents outside the held-out quarter. Without any labelled document
    the network knows no language and calls every text undetermined.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~is_held_out("doc_id"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return train_network([], [], steps=0)
    limits = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, sample_limit(min(1, texts_per_language / n)))])
    chosen = labelled.where(sample_hash("doc_id") <= F.element_at(limits, F.col("lang")))
    words = words_of(F.col("text"))
    step = F.ceil(F.size(words) / words_per_text)
    spread = let(F.struct(words.alias("all"), step.alias("step")), lambda s: F.filter(s["all"], lambda w, i: i % s["step"] == 0))
    rows = chosen.select("lang", F.array_join(spread, " ").alias("text")).collect()
    return train_network([r["text"] for r in rows], [r["lang"] for r in rows])


def identify(docs: DataFrame, net: Network) -> DataFrame:
    """Add lang_pred and score (0 to 1: the document's mean probability of that language).

    Whole texts are read. A text that is null or has no letter is `und` with score 0. Columns of the same names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    @F.arrow_udf("lang_pred string, score double")
    def label(texts: pa.Array) -> pa.Array:
        net = shared.value
        names, scores = [], []
        for at in range(0, len(texts), 1000):
            found = document_probabilities(net, texts[at : at + 1000])
            if net.languages:
                best = found.argmax(axis=1)
                names += [net.languages[k] for k in best]
                scores += np.clip(found[np.arange(len(best)), best], 0, 1).tolist()
        if not net.languages:
            names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang_pred", "score"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn("_label", label.asNondeterministic()("text")).select(
        *kept,
        F.when(has_letter, F.col("_label.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(has_letter, F.col("_label.score")).otherwise(0.0).alias("score"),
    )
