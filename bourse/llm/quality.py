"""Quality scores from an additive model whose every part can be read as a table.

Each text becomes a few shares and lengths.  The model holds one table per
measure and one per pair of measures: a score is the sum of what the text's
bins say.  The tables are learned in turns, each turn adding a small tree of a
few cuts on one measure, then on one pair, fitted to what is still wrong.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.labelled import held_out, training_rows
from bourse.llm.words import NOT_SPACE, blocks, hashed_words

#: What a text is measured by, in order.
MEASURES = ("words", "bytes a word", "capitals", "digits", "sentence signs", "other signs", "non-ASCII bytes",
            "lines a word", "distinct words", "words that repeat the last one", "distinct lines")
#: Labelled documents of each class the model is fitted on, at most.
TRAINING_ROWS = 5000
BINS, PAIR_BINS = 32, 8

_KINDS = np.full(256, 3)  # of bytes: 0 letters and white space, 1 capitals, 2 digits, 3 other signs, 4 sentence signs, 5 non-ASCII
_KINDS[[ord(c) for c in "abcdefghijklmnopqrstuvwxyz \t\n\x0b\x0c\r"]] = 0
_KINDS[65:91], _KINDS[48:58], _KINDS[128:] = 1, 2, 5
_KINDS[[ord(c) for c in ".,;:?'\"()-"]] = 4


def measures(texts: Sequence[str | None]) -> np.ndarray:
    """One row of MEASURES for each text; null counts as empty."""
    rows = [np.zeros((0, len(MEASURES)))]
    for _, block in blocks(texts):
        words, limits = hashed_words(block, NOT_SPACE)
        n = np.diff(limits)
        owner = np.repeat(np.arange(len(block)), n)
        size = np.array([len(t) for t in block])
        kinds = np.bincount(np.repeat(np.arange(len(block)), size) * 6 + _KINDS[np.frombuffer(b"".join(block), dtype=np.uint8)], minlength=6 * len(block)).reshape(-1, 6)
        again = np.append(False, (words[1:] == words[:-1]) & (owner[1:] == owner[:-1]))[:len(words)]
        lines = [[x for x in t.split(b"\n") if x] for t in block]
        count = np.array([len(x) for x in lines])
        some, long = np.maximum(n, 1), np.maximum(size, 1)
        rows.append(np.stack([
            n, size / some, *(kinds[:, k] / long for k in (1, 2, 4, 3, 5)), count / some,
            [len(np.unique(words[a:z])) / max(1, z - a) for a, z in zip(limits, limits[1:])],
            np.bincount(owner[again], minlength=len(block)) / some,
            [len(set(x)) / max(1, len(x)) for x in lines]], axis=1))
    return np.concatenate(rows)


@dataclass
class AdditiveModel:
    """Cuts of every measure, and a table for each and for each pair."""

    cuts: list[np.ndarray]
    coarse: list[np.ndarray]
    single: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray]
    bias: float

    def bins(self, x: np.ndarray, coarse: bool = False) -> np.ndarray:
        return np.stack([np.searchsorted(c, x[:, j], side="right") for j, c in enumerate(self.coarse if coarse else self.cuts)])

    def scores(self, x: np.ndarray) -> np.ndarray:
        fine, coarse, total = self.bins(x), self.bins(x, True), np.full(len(x), self.bias)
        for j, table in enumerate(self.single):
            total += table[fine[j]]
        for (i, j), table in self.pairs.items():
            total += table[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-total))


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Values for a row of bins from cuts in two, each where it helps most."""
    s, w = np.append(0, np.cumsum(slope)), np.append(0, np.cumsum(weight))
    gain = s[1:-1] ** 2 / (w[1:-1] + 1) + (s[-1] - s[1:-1]) ** 2 / (w[-1] - w[1:-1] + 1)
    if not depth or not len(gain) or gain.max() <= s[-1] ** 2 / (w[-1] + 1) + 1e-9:
        return np.full(len(slope), s[-1] / (w[-1] + 1))
    cut = int(gain.argmax()) + 1
    return np.concatenate([_tree(slope[:cut], weight[:cut], depth - 1), _tree(slope[cut:], weight[cut:], depth - 1)])


def _cross(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Values for a table of bins from one cut of each side, together where they help most."""
    best, found = -1.0, np.zeros_like(slope)
    for i in range(1, len(slope)):
        for j in range(1, slope.shape[1]):
            parts = [(slice(0, i), slice(0, j)), (slice(0, i), slice(j, None)), (slice(i, None), slice(0, j)), (slice(i, None), slice(j, None))]
            values = [(slope[p].sum(), weight[p].sum() + 1) for p in parts]
            gain = sum(s * s / w for s, w in values)
            if gain > best:
                best, found = gain, np.zeros_like(slope)
                for p, (s, w) in zip(parts, values):
                    found[p] = s / w
    return found


def fit_quality(x: np.ndarray, labels: Sequence[int], weights: Sequence[float] | None = None, rounds: int = 60, pair_rounds: int = 8, rate: float = 0.3) -> AdditiveModel:
    """Fits the tables to rows of measures labelled 0 or 1.

    First the measures take turns for `rounds` rounds, then the pairs for
    `pair_rounds`, each adding `rate` of its tree.
    """
    y = np.asarray(labels, dtype=np.float64)
    weigh = np.ones(len(y)) if weights is None else np.asarray(weights, dtype=np.float64)
    quantiles = lambda k: [np.unique(np.quantile(c, np.arange(1, k) / k)) if len(y) else np.zeros(0) for c in x.T]
    mean = (weigh @ y + 0.5) / (weigh.sum() + 1)
    model = AdditiveModel(quantiles(BINS), quantiles(PAIR_BINS), np.zeros((x.shape[1], BINS)), {}, float(np.log(mean / (1 - mean))))
    if not len(y) or y.min() == y.max():
        return model
    fine, coarse, total = model.bins(x), model.bins(x, True), np.full(len(y), model.bias)

    def wrong() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return weigh * (y - p), weigh * p * (1 - p)

    for _ in range(rounds):
        for j, b in enumerate(fine):
            slope, curve = wrong()
            step = rate * _tree(np.bincount(b, slope, BINS), np.bincount(b, curve, BINS), 2)
            model.single[j] += step
            total += step[b]
    for _ in range(pair_rounds):
        for i, j in combinations(range(x.shape[1]), 2):
            slope, curve = wrong()
            b = coarse[i] * PAIR_BINS + coarse[j]
            step = rate * _cross(*(np.bincount(b, v, PAIR_BINS ** 2).reshape(PAIR_BINS, -1) for v in (slope, curve)))
            model.pairs[i, j] = model.pairs.get((i, j), 0) + step
            total += step.ravel()[b]
    return model


def quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS, least: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted (score of `least` or more) for every row of docs (doc_id, text).

    The model is fitted to labels (doc_id, quality) of at most `most` documents
    of each class, weighed back to the classes' shares; documents held out are
    never among them.  Only texts are scored on.  Null counts as empty, and
    empty texts get the score that the tables give to a text of no words.
    Without labels of both classes, all scores are alike.  Repeated rows and
    null ids are scored as they come; other columns are ignored.
    """
    def measured(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"label": frame["label"], "x": list(measures(frame["text"]))})

    rows = training_rows(docs, labels, "quality", most).mapInPandas(measured, "label int, x array<double>").toPandas()
    rows = rows.iloc[sorted(range(len(rows)), key=lambda i: (rows["label"].iloc[i], tuple(rows["x"].iloc[i])))]
    shares = {r["label"]: r["count"] for r in labels.where(~held_out() & F.col("quality").isNotNull()).groupBy(F.col("quality").cast("int").alias("label")).count().collect()}
    sizes = rows["label"].value_counts()
    weights = rows["label"].map(lambda k: shares[k] / sizes[k]).to_numpy(dtype=np.float64)
    x = np.stack(list(rows["x"])) if len(rows) else np.zeros((0, len(MEASURES)))
    model = docs.sparkSession.sparkContext.broadcast(fit_quality(x, rows["label"], weights * len(rows) / weights.sum() if len(rows) else weights))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": model.value.scores(measures(frame["text"]))})

    return (docs.select("doc_id", "text").mapInPandas(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted")))
