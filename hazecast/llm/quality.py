"""Document quality by boosted trees over text statistics.

All statistics of a batch of texts are computed together on arrays. The trees are
complete, so a model is three arrays (feature and threshold of each inner node,
value of each leaf) and scoring walks all rows down a tree at once. A feature can
be bound to raise or to lower quality only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm import words
from hazecast.llm.shared import with_labels

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Features and the direction in which each may move quality: -1 down only, 0 either way.
FEATURES = {
    "symbols_per_word": -1, "repeated_line_share": -1, "repeated_word_share": -1,
    "word_length": 0, "words": 0, "stops_per_word": 0, "capitals_per_word": 0, "digits_per_word": 0, "lines_per_word": 0,
}


def _table(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_SYMBOL, _STOP, _DIGIT = _table(b"#*$%&|<>"), _table(b".!?"), _table(b"0123456789")
_CAPITAL, _LINE = _table(bytes(range(65, 91))), _table(b"\n")
#: First byte of a character in UTF-8.
_LEAD = _table(bytes([*range(128), *range(192, 256)]))


def _repeats(value: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur more than once in their text, and which of these are not the first."""
    key = value ^ words.mixed_bits(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    again, first = np.zeros(len(key), bool), np.zeros(len(key), bool)
    again[order[1:]], first[order[:-1]] = same, same
    return again | first, again


def statistics(texts: list[bytes], width: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """COUNTS and FEATURES of each text, one row each.

    Words in runs of ``width`` words that occur twice or more in the text count as
    repeated, and lines with a word that equal an earlier line as duplicate.
    """
    found = words.scan(texts)
    n = found.count
    inside = np.zeros(len(found.data) + 1, np.int8)
    inside[found.start], inside[found.stop] = 1, -1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    chars = found.per_text(_LEAD[found.data] & inside)
    symbols, stops, digits, capitals, lines = (found.per_text(t[found.data]) for t in (_SYMBOL, _STOP, _DIGIT, _CAPITAL, _LINE))

    stop = np.flatnonzero(_LINE[found.data])
    start = np.concatenate([[0], stop[:-1] + 1]) if len(stop) else stop
    full = np.searchsorted(found.start, stop) > np.searchsorted(found.start, start)
    start, stop = start[full], stop[full]
    text = np.searchsorted(found.offset, start, "right") - 1
    copies = np.bincount(text[_repeats(found.hashes(start, stop), text)[1]], minlength=len(texts))

    value, first = words.windows(found, width)
    twice = first[_repeats(value, found.text[first])[0]]
    cover = np.bincount(twice, minlength=len(found.hash) + width + 1) - np.bincount(twice + width, minlength=len(found.hash) + width + 1)
    repeated = np.bincount(found.text[np.cumsum(cover)[: len(found.hash)] > 0], minlength=len(texts))

    some = np.maximum(n, 1)
    counts = np.stack([n, chars, symbols, copies, repeated], axis=1)
    ratios = [symbols / some, copies / np.maximum(lines, 1), repeated / some, chars / some, n, stops / some, capitals / some, digits / some, lines / some]
    return counts, np.stack(ratios, axis=1).astype(float)


@dataclass
class Trees:
    """Boosted complete trees: row t of each array is a tree, its nodes in breadth-first order."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while (node < len(feature)).all() and len(x):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def boost(x: np.ndarray, y: np.ndarray, signs: list[int], trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64, ridge: float = 5.0) -> Trees:
    """Fit trees to labels ``y`` (0 or 1). ``signs`` bind features: 1 up only, -1 down only, 0 free."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins)[1:-1])) for c in x.T]
    code = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)], axis=1)  # c > e[k] exactly if code > k
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    model = Trees(np.log(share / (1 - share)), *(np.zeros((trees, 2**depth - k), t) for k, t in ((1, np.int64), (1, float), (0, float))))
    total = np.full(len(y), model.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, weight, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
        low, high = np.full(2 ** (depth + 1) - 1, -4.0), np.full(2 ** (depth + 1) - 1, 4.0)
        for at in range(2**depth - 1):
            here = np.flatnonzero(node == at)
            best, split = 1e-6, None
            for f, sign in enumerate(signs):
                g = np.cumsum(np.bincount(code[here, f], slope[here], minlength=len(edges[f]) + 1))
                h = np.cumsum(np.bincount(code[here, f], weight[here], minlength=len(edges[f]) + 1))
                left = np.clip(g[:-1] / (h[:-1] + ridge), low[at], high[at])
                right = np.clip((g[-1] - g[:-1]) / (h[-1] - h[:-1] + ridge), low[at], high[at])
                gain = g[:-1] ** 2 / (h[:-1] + ridge) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + ridge) - g[-1] ** 2 / (h[-1] + ridge)
                gain = np.where(sign * (right - left) >= 0, gain, 0)
                if len(gain) and gain.max() > best:
                    k = int(gain.argmax())
                    best, split = gain[k], (f, edges[f][k], sign, (left[k] + right[k]) / 2)
            f, threshold, sign, middle = split or (0, np.inf, 0, 0.0)
            model.feature[t, at], model.threshold[t, at] = f, threshold
            a, b = 2 * at + 1, 2 * at + 2
            low[[a, b]], high[[a, b]] = low[at], high[at]
            if sign:  # all below one child stays on its side of the middle
                (high if sign > 0 else low)[a] = middle
                (low if sign > 0 else high)[b] = middle
            node[here] = np.where(x[here, f] > threshold, b, a)
        leaves = node - (2**depth - 1)
        value = np.bincount(leaves, slope, 2**depth) / (np.bincount(leaves, weight, 2**depth) + ridge)
        model.leaf[t] = rate * np.clip(value, low[-(2**depth) :], high[-(2**depth) :])
        total += model.leaf[t][leaves]
    return model


def _measured(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    data = [t.encode() if t else b"" for t in texts]
    for begin, end in words.groups(data):
        yield statistics(data[begin:end])


def learn(docs: DataFrame, labels: DataFrame, rows: int = 20_000) -> Trees | None:
    """Trees learned from the texts of ``docs`` that ``labels`` (doc_id, quality 0/1) mark, ``rows`` of them at most.

    Returns None if the sample doesn't hold both labels.
    """
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.concatenate([f for _, f in _measured(batch["text"])]) if len(batch) else []
            yield pd.DataFrame({"quality": batch["quality"], "x": list(x)})

    seen = with_labels(docs, labels, "quality", rows).mapInPandas(measure, "quality int, x array<double>").toPandas()
    if seen["quality"].nunique() < 2:
        return None
    seen = seen.loc[np.lexsort(np.stack(seen["x"]).T)]  # the order of rows must not sway sums
    return boost(np.stack(seen["x"]), seen["quality"].to_numpy(float), list(FEATURES.values()))


def judged(docs: DataFrame, model: Trees | None, fewest_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """Statistics and verdict for each of ``docs`` (doc_id, text).

    Returns doc_id, COUNTS, base_failed (fewer than ``fewest_words`` words, or more than
    ``most_repeated`` percent of them repeated), quality (the model's score from 0 to 1)
    and kept (not failed and a score of at least one half). Without a model all that
    doesn't fail is kept. Null and empty texts have no words. Rows without an id and other columns are
    ignored; no rows give no rows.
    """

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = 0
            for counts, x in _measured(batch["text"]):
                out = pd.DataFrame(counts, columns=list(COUNTS))
                out.insert(0, "doc_id", batch["doc_id"].to_numpy()[at : at + len(out)])
                at += len(out)
                out["base_failed"] = (out["n_words"] < fewest_words) | (100 * out["n_repeat_words"] > most_repeated * out["n_words"])
                out["quality"] = model.score(x) if model else 1.0
                out["kept"] = ~out["base_failed"] & (out["quality"] >= 0.5)
                yield out

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, quality double, kept boolean"
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    return rows.mapInPandas(judge, schema)
