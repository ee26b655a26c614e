"""Held-out accuracy of the classifiers, on made-up texts and on the corpus."""

import random

import numpy as np
import pytest

from bourse.llm.quality import fit_quality, measures, quality
from bourse.llm.toxicity import fit_toxicity, swapped, toxicity


def made_up_comments(n, seed):
    """Invented comments, insults in half of them; insults mostly fall on one group."""
    pick = random.Random(seed)
    plain = "today the people here talked about weather music lunch trains books rivers and gardens".split()
    rows = []
    for i in range(n):
        toxic = i % 2
        group = pick.choice(["muslims"] * 8 + ["christians"]) if toxic else pick.choice(["muslims"] + ["christians"] * 8)
        text = pick.choices(plain, k=25) + [group] + (["idiots", "scum"] if toxic and i % 10 else [])
        pick.shuffle(text)
        rows.append((" ".join(text), toxic))
    return rows


def test_swapping_identity_terms():
    assert swapped("Muslims and women, womenfolk") == "christians and men, womenfolk"


def test_swap_penalty_clears_neutral_mentions():
    texts, labels = zip(*made_up_comments(400, 1))
    neutral = ["the muslims here talked about music and gardens", "the christians here talked about music and gardens"]
    gap = lambda model: abs(np.diff(model.scores(neutral))[0])
    with_penalty, without = fit_toxicity(texts, labels), fit_toxicity(texts, labels, penalty=0)
    assert gap(with_penalty) < 0.25 * gap(without)
    assert with_penalty.scores(neutral).max() < 0.5 < with_penalty.scores(["those scum idiots talked about music and gardens"])[0]


def test_one_class_or_none_gives_equal_scores(spark, docs_of):
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    docs = docs_of([(1, None), (None, "x"), (1, None)])
    for job in (toxicity, quality):
        rows = job(docs, labels).collect()
        assert len(rows) == 3 and len({r.score for r in rows}) == 1
    assert quality(docs_of([]), labels).count() == 0


def test_tables_learn_an_interaction():
    pick = np.random.default_rng(1)
    x = pick.random((3000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(int)
    model = fit_quality(x[:2000], y[:2000])
    assert ((model.scores(x[2000:]) > 0.5) == y[2000:]).mean() > 0.9


def test_measures_of_odd_texts():
    assert np.isfinite(measures([None, "", " \n", "x" * 100_000, "É!"])).all() and measures([]).shape == (0, 11)


@pytest.mark.parametrize("job, label, least", [(toxicity, "toxic", 0.85), (quality, "quality", 0.95)])
def test_held_out_accuracy(spark, sf001, job, label, least):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = job(spark.read.parquet(f"{sf001}/documents.parquet"), labels).join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 50 and np.mean([r.predicted == r[label] for r in rows]) >= least


def test_a_text_scores_the_same_wherever_it_stands():
    rows = made_up_comments(60, 2)
    model = fit_toxicity(*zip(*rows))
    texts = [t for t, _ in rows] + ["", None, "idiots", "x" * 70_000]
    alone = [model.scores([t])[0] for t in texts]
    assert model.scores(texts).tolist() == alone
    assert model.scores(texts[::-1]).tolist() == alone[::-1]
