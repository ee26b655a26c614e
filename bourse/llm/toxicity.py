"""Toxicity scores that do not hang on which group of people a text mentions.

The classifier is a logistic regression over runs of six bytes, which catch
insults in any language and inflection.  Texts that name a group are also seen
with another group of the same kind in its place, and the fit pays for every
change this makes to a score.  So terms for groups that are often insulted get
no blame of their own, and neutral mentions of them stay clean.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.labelled import held_out, training_rows
from bourse.llm.words import blocks

#: Names of groups that may stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "straight"), ("lesbian", "heterosexual"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"), ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"), ("immigrants", "locals"), ("old", "young"), ("disabled", "healthy"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("ausländer", "einheimische"), ("schwule", "heteros"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("étrangers", "français"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("extranjeros", "españoles"),
)
#: Labelled documents of each class the model is fitted on, at most.
TRAINING_ROWS = 1500
#: Standard errors taken off the odds ratio of a byte run.
CERTAINTY = 2.5
#: Numbers of the hashed byte runs.
BITS = 18

_CHARS = np.arange(256, dtype=np.uint64)
_CHARS[[c for c in range(128) if not chr(c).isalnum()]] = 32
_CHARS[65:91] += np.uint64(32)


def byte_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of six bytes, and where each text's runs begin (and the last end).

    A-Z count as a-z and ASCII signs as spaces.  Each text is taken between
    spaces, and no run reaches into the next text.
    """
    data = _CHARS[np.frombuffer(b"".join(b"   " + t + b"   " for t in texts), dtype=np.uint8)]
    two = data[:-1] | data[1:] << np.uint64(8)
    four = two[:-2] | two[2:] << np.uint64(16)
    six = four[:-2] | two[4:] << np.uint64(32)
    hashes = (six * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)).astype(np.int64)
    ends = np.cumsum([len(t) + 6 for t in texts])[:-1]
    return np.delete(hashes, (ends[:, None] - np.arange(1, 6)).ravel()), np.cumsum([0] + [len(t) + 1 for t in texts])


def swapped(text: str, groups: Sequence[Sequence[str]] = IDENTITY_TERMS) -> str:
    """The text with every identity term replaced by the next one of its group."""
    following = {term: group[(i + 1) % len(group)] for group in groups for i, term in enumerate(group)}
    return regex.sub(r"\w+", lambda m: following.get(m[0].lower(), m[0]), text)


@dataclass
class ToxicityModel:
    """A weight for every hashed byte run, and where scores tip over."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """Between 0 and 1 for each text, higher for toxic ones; null counts as empty."""
        found = [np.zeros(0)]
        for _, block in blocks(texts):
            runs, limits = byte_runs(block)
            found.append(np.add.reduceat(self.weights[runs], limits[:-1]) / np.diff(limits))
        return 1 / (1 + np.exp(-np.clip(np.concatenate(found) + self.bias, -30, 30)))


def _shares(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, byte run and share of the text, for all byte runs of all texts."""
    rows, runs, shares = [], [], []
    for first, block in blocks(texts):
        hashes, limits = byte_runs(block)
        for i, (a, z) in enumerate(zip(limits, limits[1:])):
            run, times = np.unique(hashes[a:z], return_counts=True)
            rows.append(np.full(len(run), first + i, dtype=np.int32))
            runs.append(run.astype(np.int32))
            shares.append((times / (z - a)).astype(np.float32))
    return np.concatenate(rows), np.concatenate(runs), np.concatenate(shares)


def fit_toxicity(texts: Sequence[str], labels: Sequence[int], groups: Sequence[Sequence[str]] = IDENTITY_TERMS,
                 penalty: float = 10.0, steps: int = 150) -> ToxicityModel:
    """Fits the model to texts labelled 0 or 1.

    `penalty` is the price of a score that changes when identity terms are
    swapped.  Byte runs start from how much more often toxic texts hold them.
    """
    y = np.asarray(labels, dtype=np.float64)
    if not len(y) or y.min() == y.max():
        return ToxicityModel(np.zeros(1 << BITS), 0.0 if not len(y) else 4.0 * (2 * y[0] - 1))
    row, run, share = _shares(texts)
    toxic = np.bincount(run, weights=y[row], minlength=1 << BITS)
    clean = np.bincount(run, minlength=1 << BITS) - toxic
    odds = np.log((toxic + 0.5) / (y.sum() + 1)) - np.log((clean + 0.5) / ((1 - y).sum() + 1))
    # Chance alone makes rare byte runs look telling, so an odds ratio counts as far as it is certain.
    certain = np.abs(odds) - CERTAINTY * np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
    scale = np.sign(odds) * np.maximum(certain, 0) * 100
    keep = scale[run] != 0
    row, run, x = row[keep], run[keep], share[keep] * scale[run[keep]]

    changed = [(t, s) for t in texts if (s := swapped(t, groups)) != t]
    if changed:
        a, b = _shares([t for t, _ in changed]), _shares([s for _, s in changed])
        c_row, c_run = np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]])
        c_x = np.concatenate([a[2], -b[2]]) * scale[c_run]

    names, run = np.unique(run, return_inverse=True)
    place = np.zeros(1 << BITS, dtype=np.int64)
    place[names] = np.arange(len(names))
    if changed:
        known = np.isin(c_run, names)
        c_row, c_run, c_x = c_row[known], place[c_run[known]], c_x[known]
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    w, bias = np.full(len(names) + 1, 0.1), 0.0
    mean, spread = np.zeros(len(w)), np.zeros(len(w))
    for step in range(1, steps + 1):
        score = np.bincount(row, weights=x * w[run], minlength=len(y)) + w[-1] - 3
        error = balance * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - y) / len(y)
        slope = np.append(np.bincount(run, weights=x * error[row], minlength=len(names)), error.sum())
        slope[:-1] += 1e-4 * w[:-1] / len(names)
        if changed:
            change = np.bincount(c_row, weights=c_x * w[c_run], minlength=len(changed))
            slope[:-1] += penalty * np.bincount(c_run, weights=c_x * change[c_row], minlength=len(names)) / len(changed)
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        w -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-9)
    weights = np.zeros(1 << BITS)
    weights[names] = w[:-1] * scale[names]
    return ToxicityModel(weights, float(w[-1] - 3))


def toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> DataFrame:
    """doc_id, held_out, score and predicted (score of 0.5 or more) for every row of docs (doc_id, text).

    The model is fitted to labels (doc_id, toxic) of at most `most` documents
    of each class; documents held out are never among them.  Only texts are
    scored on.  Null and empty texts get the score of a text without any sign
    of toxicity.  Without labels of both classes, all scores are alike.
    Repeated rows and null ids are scored as they come; other columns are ignored.
    """
    rows = training_rows(docs, labels, "toxic", most).toPandas().sort_values(["label", "text"], na_position="first")
    model = docs.sparkSession.sparkContext.broadcast(fit_toxicity([t or "" for t in rows["text"]], rows["label"]))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": model.value.scores(frame["text"])})

    return (docs.select("doc_id", "text").mapInPandas(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
