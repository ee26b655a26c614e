"""Spelling variants against a comparison of all pairs of words."""

import random

from pyspark.sql import functions as F

from bourse.llm.spelling import document_words, near_words, spelling_forms, word_counts


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def brute_forms(counts, times=10):
    form, near = {}, {}
    for a in counts:
        close = [b for b in counts if one_apart(a, b)]
        near[a] = len(close)
        best = min(close, key=lambda b: (-counts[b], b), default=None)
        form[a] = best if best is not None and counts[best] >= times * counts[a] else None
    root = {}
    for a in counts:
        root[a] = a
        while form[root[a]]:
            root[a] = form[root[a]]
    return {(a, form[a], root[a], counts[a], near[a], counts[form[a]] if form[a] else None) for a in counts}


def made_up_words(seed=7):
    """Invented words with misspellings of them, some of very few different letters."""
    pick = random.Random(seed)
    counts = {"": 3, "a": 5, "b": 70, "ab": 1, "über": 4, "uber": 900, "aaaaaaa": 3, "aaaaaaaa": 40, "aaaaaaaaa": 7000, "x" * 500: 9, "x" * 499: 100}
    for letters in ("abcdefghijklmnopqrstuvwxyzéü", "ab", "ab"):
        for _ in range(120):
            word = "".join(pick.choices(letters, k=pick.randrange(5, 11)))
            for _ in range(pick.randrange(4)):
                counts.setdefault(word, pick.choice([1, 2, 3, 30, 400, 5000]))
                k = pick.randrange(len(word))
                word = word[:k] + pick.choice(["", pick.choice(letters), word[k] + pick.choice(letters)]) + word[k + 1:]
    return counts


def test_forms_match_all_pairs(spark):
    counts = made_up_words()
    words = spark.createDataFrame([(w, n, "x", 1) for w, n in counts.items()] + [(None, 8, "x", 1)], "word string, n int, near string, size int")
    del counts[""]
    assert set(map(tuple, spelling_forms(words.repartition(3)).collect())) == brute_forms(counts)


def test_halves_shared_by_many_words_are_divided(spark):
    counts = made_up_words(8)
    del counts[""]
    words = spark.createDataFrame(list(counts.items()), "word string, n long")

    def totals(**settings):
        return {r.word: (r.n_near, r.near_n) for r in near_words(words, **settings).groupBy("word").agg(F.sum("n_near").alias("n_near"), F.max("near_n").alias("near_n")).collect()}

    want = totals()
    assert totals(block_words=3) == want
    assert {w: n for w, (n, _) in want.items()} == {w: n for w, _, _, _, n, _ in brute_forms(counts) if n}


def test_words_of_documents(docs_of):
    rows = [(1, "Strasse straße, STRASSEN x"), (2, None), (3, ""), (4, "strassen STRAßE Éclairs2Éclairs"), (4, "a" * 200_000)]
    words = document_words(docs_of(rows), least_length=6)
    assert sorted((r.doc_id, r.word[:9]) for r in words.collect()) == sorted(
        [(1, "strasse"), (1, "straße"), (1, "strassen"), (4, "strassen"), (4, "straße"), (4, "Éclairs"), (4, "Éclairs"), (4, "a" * 9)])
    assert sorted(map(tuple, word_counts(words, 6).collect())) == [("strassen", 2), ("straße", 2), ("Éclairs", 2)]
    assert spelling_forms(word_counts(words, 1000)).collect() == []
