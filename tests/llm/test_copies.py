"""Exact and near copies against brute force over all pairs."""

import hashlib
import random
import re

from bourse.llm.exact_copies import copy_groups
from bourse.llm.near_copies import shingle_groups

LOWER = {i: i + 32 for i in range(65, 91)}


def brute_groups(rows, size=5, percent=75):
    sets, root = {}, {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
        root[i] = i

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


def made_up_texts(seed=5):
    """Invented texts: unique ones, copies with a few words changed, and many around one shared passage."""
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    base = pick.choices(words, k=60)
    passage = pick.choices(words, k=30)
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "One two"), (5, "one  TWO"), (6, "É one two three four"), (7, "a " * 3000), (8, "a " * 2990)]
    for i in range(9, 129):
        if i % 3 == 0:  # near copies of one text, more or less changed
            text = list(base)
            for _ in range(pick.choice([0, 1, 1, 2, 2, 3, 5])):
                text[pick.randrange(60)] = pick.choice(words)
        elif i % 3 == 1:  # the passage among few other words
            text = pick.choices(words, k=pick.randrange(0, 14)) + passage + pick.choices(words, k=pick.randrange(0, 14))
        else:
            text = pick.choices(words, k=pick.randrange(1, 90))
        rows.append((i, " ".join(text)))
    return rows


def test_near_copies_match_all_pairs(docs_of):
    rows = made_up_texts()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_groups(docs_of(rows).repartition(5)).collect()}
    assert got == brute_groups(rows)


def test_near_copies_compare_a_crowd_without_a_row_for_each_pair(docs_of, monkeypatch):
    """Shortened copies of one text, made up for the test: eight groups that share most of it, yet too little to be linked."""
    from bourse.llm import near_copies
    words = [f"w{i}" for i in range(264)]
    rows = [(i, " ".join(words[:i % 8 * 30] + words[i % 8 * 30 + 48:] + [f"end{i}"])) for i in range(320)]
    compared, similar = [], near_copies._similar
    monkeypatch.setattr(near_copies, "_similar", lambda pairs, *rest: compared.append(pairs) or similar(pairs, *rest))
    monkeypatch.setattr(near_copies, "BLOCK", 100)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_groups(docs_of(rows)).collect()}
    assert got == brute_groups(rows) and len({group for _, group in got.values()}) == 8
    assert max(pairs.count() for pairs in compared) < 10 * len(rows)


def test_near_copies_of_no_repeated_and_unnamed_documents(docs_of):
    assert shingle_groups(docs_of([])).collect() == []
    got = shingle_groups(docs_of([(3, "a b c d e f"), (3, "a b c d e f"), (9, "a b c d e f"), (None, "a b c d e f"), (None, "g h"), (None, None)])).collect()
    assert sorted(map(tuple, got), key=str) == [(3, 2, 3), (3, 2, 3), (9, 2, 3), (None, 0, None), (None, 1, None), (None, 2, 3)]


def test_exact_copies_match_grouping_whole_texts(docs_of):
    long = "x y" * 9000
    rows = [(1, None), (2, " "), (3, "a b"), (4, "ab"), (5, "a  b"), (6, "ab\u00a0"), (7, long), (8, long + "!"), (9, long + " "), (10, "é" * 32), (11, "é" * 33), (12, "a\nb "), (13, "é" * 32)]
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    want = {(i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}
    for first in (1, 64):
        assert set(map(tuple, copy_groups(docs_of(rows).repartition(3), first=first).collect())) == want


def test_exact_copies_keep_one_of_repeated_rows(docs_of):
    got = copy_groups(docs_of([(4, "a"), (4, "a"), (None, "a"), (None, "b")])).collect()
    assert sorted((r.group_size, r.kept) for r in got) == [(1, True), (3, False), (3, False), (3, True)]
    assert {r.keep_id for r in got if r.group_size == 3} == {4}
    assert copy_groups(docs_of([])).collect() == []
