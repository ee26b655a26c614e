"""Near copies: documents whose sets of word shingles have a high Jaccard similarity.

The join is exact.  Two sets that are similar enough must share elements near
the front of any common ordering of all elements, so a pair is looked at only
if it does so under several different orderings:

1. Elements are first ordered by hash.  Each document sends the first half of
   its set to the tasks in charge of those hashes, packed as arrays, and learns
   how many of them occur in a different set.  Most documents learn that too
   few do, and are done.
2. The others are ordered by how common their elements are, rarest first, with
   ties broken by a different hash in each ordering.  Passages and lines that
   very many documents share come last and bring nobody together.
3. Documents of equal sets are represented by one.  The representatives are
   first compared with the smallest id of the same least hash, then with single
   members of the largest group around, which joins large groups of near copies
   along a few links.  All pairs still apart that share front elements are then
   compared exactly: one by one where few documents share an element, and as
   blocks of documents where very many do, without a row for each pair.

Only groups matter for deduplication, so pairs inside a group that is already
joined are not listed; no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.tables import connected, saved, unnamed
from bourse.llm.words import NOT_SPACE, blocks, hashed_words, mixed

#: Elements a task gathers before it sends them on.
GATHER = 2_000_000
#: Characters of text for each hash range, so that what a range holds does not grow with the corpus.
RANGE_CHARS = 16_000_000
#: Orderings under which a pair must share front elements.
ORDERINGS = 3
#: Other hashes by which groups of near copies are tied to their smallest id.
TIES = 6
#: Documents that share an element before they are compared as blocks.
CROWD = 200
#: Documents of a block.
BLOCK = 2000


def shingle_sets(texts: pd.Series, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct runs of `size` words, as sorted hashes.

    White space parts words and A-Z count as a-z.  A text of fewer words is
    one run; one without words has none.
    """
    factors = np.array([pow(0xD6E8FEB86659FD93, k, 1 << 64) for k in range(size)], dtype=np.uint64)
    for _, block in blocks(texts):
        words, limits = hashed_words(block, NOT_SPACE)
        runs = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
        for k in range(size):
            runs += words[k:k + len(runs)] * factors[k]
        runs = mixed(runs)
        for a, z in zip(limits, limits[1:]):
            if z - a >= size:
                yield np.unique(runs[a:z - size + 1])
            else:
                short = words[a:z] * factors[:z - a]
                yield mixed(short.sum(keepdims=True) + np.uint64(z - a)) if z > a else short


def _mark(found: np.ndarray) -> int:
    """A number that equal sets have in common; never 0."""
    return int(found.view(np.int64).sum()) | 1


def _needed(n, percent: int):
    """How many elements of a set of n any partner must share."""
    return -(-n * percent // 100)


def _questions(size: int, percent: int, ranges: int):
    """Packs the front half of all sets of a part of the corpus, dealt by hash range."""

    def packed(batch: int, ids: list, sets: list[np.ndarray]) -> pd.DataFrame:
        n = np.array([len(s) for s in sets])
        marks = np.array([_mark(s) for s in sets], dtype=np.int64).astype(np.uint64)
        _, first, own = np.unique(np.stack([marks, n.astype(np.uint64)]), axis=1, return_index=True, return_inverse=True)
        own = own.ravel()
        fronts = []
        for i in first:
            least = _needed(n[i], percent)
            fronts.append(sets[i][:n[i] - least + max(1, least // 3)])
        elements = np.concatenate(fronts)
        owner = np.repeat(np.arange(len(first)), [len(f) for f in fronts])
        order = np.argsort(elements, kind="stable")
        elements, owner = elements[order], owner[order]
        new = np.diff(elements, prepend=~elements[:1]) != 0
        times = np.diff(np.flatnonzero(np.append(new, True)))
        common = np.repeat(times > 1, times)
        # Elements of several sets here count as shared at once and are sent once, for the sake of the others.
        found = np.bincount(owner[common], minlength=len(first))
        owner[common] = len(first)
        elements, owner = elements[new | ~common], owner[new | ~common]
        part = (elements >> np.uint64(32)) % np.uint64(ranges)
        order = np.lexsort((owner, part))
        elements, owner, part = elements[order].astype(np.uint32), owner[order], part[order].astype(np.int64)
        limits = np.searchsorted(part, np.arange(ranges + 1))
        rows = [(r, batch, elements[a:z].tobytes(),
                 np.bincount(owner[a:z], minlength=len(first) + 1).astype(np.uint32).tobytes(),
                 np.append(marks[first], np.uint64(0)).tobytes(), None)
                for r, a, z in zip(range(ranges), limits, limits[1:]) if z > a]
        about = np.stack([np.array(ids, dtype=np.int64), n, marks.astype(np.int64), own, found[own]])
        return pd.DataFrame([*rows, (None, batch, None, None, None, about.astype(np.int64).tobytes())],
                            columns=["part", "batch", "elements", "sizes", "marks", "about"])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batch, ids, sets, held = TaskContext.get().partitionId() << 32, [], [], 0
        for frame in frames:
            for doc_id, found in zip(frame["doc_id"], shingle_sets(frame["text"], size)):
                ids.append(doc_id)
                sets.append(found)
                held += len(found)
                if held >= GATHER:
                    yield packed(batch, ids, sets)
                    batch, ids, sets, held = batch + 1, [], [], 0
        if ids:
            yield packed(batch, ids, sets)

    return run


def _answers(rows: pd.DataFrame) -> pd.DataFrame:
    """For one hash range: how many elements of each set also occur in another one."""
    elements = np.concatenate([np.frombuffer(x, np.uint32) for x in rows["elements"]])
    sizes = [np.frombuffer(x, np.uint32) for x in rows["sizes"]]
    marks = np.concatenate([np.repeat(np.frombuffer(m, np.uint64), s) for m, s in zip(rows["marks"], sizes)])
    order = np.argsort(elements, kind="stable")
    starts = np.flatnonzero(np.diff(elements[order], prepend=~elements[order[:1]]) != 0)
    by = marks[order]
    # A mark of 0 stands for several sets.
    shared = (np.minimum.reduceat(by, starts) != np.maximum.reduceat(by, starts)) | (by[starts] == 0)
    hit = np.empty(len(elements), dtype=np.int64)
    hit[order] = np.repeat(shared, np.diff(np.append(starts, len(elements))))
    total, at, counts = np.append(0, np.cumsum(hit)), 0, []
    for s in sizes:
        limits = at + np.append(0, np.cumsum(s, dtype=np.int64))
        counts.append(np.diff(total[limits]).astype(np.uint32).tobytes())
        at = limits[-1]
    return pd.DataFrame({"batch": rows["batch"], "counts": counts, "about": None})


def _totals(rows: pd.DataFrame) -> pd.DataFrame:
    """For one part of the corpus: every document with what all hash ranges said."""
    about = np.frombuffer(rows["about"].dropna().iloc[0], np.int64).reshape(5, -1)
    doc_id, n, mark, own, found = about
    answers = [np.frombuffer(x, np.uint32).astype(np.int64) for x in rows["counts"].dropna()]
    shared = found + (sum(answers)[own] if answers else 0)
    return pd.DataFrame({"doc_id": doc_id, "n_shingles": n, "mark": mark, "shared": shared})


def _ordering(k: int) -> Column:
    """An element's place in the k-th ordering: rare ones first, ties by that ordering's hash."""
    return F.transform("elements", lambda x: F.struct(
        F.floor(F.log2(x["times"])).alias("rarity"), F.xxhash64(x["element"], F.lit(k)).alias("tie"), x["element"].alias("element")))


def shingle_groups(docs: DataFrame, size: int = 5, percent: int = 75, ranges: int | None = None) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of docs (doc_id, text).

    Two documents are linked when their sets of `size`-word shingles have a
    Jaccard similarity of `percent` hundredths or more; component_id is the
    smallest doc_id reachable by links.  Documents without words (null or
    blank text) have no shingles and are linked with nothing.  Rows that repeat
    a doc_id are one document with several texts and get one component.  Rows
    without a doc_id are documents of their own; component_id is null if no
    document of the group has one.  Other columns are ignored.  `ranges` is the
    number of hash ranges, by default one for every 16 million characters of text.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    named, others = docs.where("doc_id is not null"), unnamed(docs)
    if others is None:
        return _groups(named, size, percent, ranges)
    found = _groups(named.union(others), size, percent, ranges)
    each = (found.join(others.select("doc_id", F.lit(True).alias("unnamed")), "doc_id", "left")
            .select(F.when(F.col("unnamed").isNull(), F.col("doc_id")).alias("doc_id"), "n_shingles", "component_id"))
    least = each.groupBy("component_id").agg(F.min("doc_id").alias("least"))
    return each.join(least, "component_id").select("doc_id", "n_shingles", F.col("least").alias("component_id"))


def _groups(docs: DataFrame, size: int, percent: int, ranges: int | None) -> DataFrame:
    """The same for documents that all have a doc_id."""
    ranges = ranges or (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // RANGE_CHARS + 1
    asked = saved(docs.mapInPandas(_questions(size, percent, ranges), "part long, batch long, elements binary, sizes binary, marks binary, about binary"),
                  "shingles")
    answered = (asked.where("part is not null").select("part", "batch", "elements", "sizes", "marks").groupBy("part")
                .applyInPandas(_answers, "batch long, counts binary, about binary"))
    each = saved(answered.union(asked.where("part is null").select("batch", F.lit(None).cast("binary"), "about"))
                 .groupBy("batch").applyInPandas(_totals, "doc_id long, n_shingles long, mark long, shared long"), "documents")

    # One document stands for all with an equal set.
    classes = each.where("n_shingles > 0").groupBy("mark", "n_shingles").agg(F.min("doc_id").alias("leader"), F.max("shared").alias("shared"))
    copies = each.where("n_shingles > 0").join(classes, ["mark", "n_shingles"]).where("doc_id <> leader").select(F.col("doc_id").alias("a"), F.col("leader").alias("b"))
    least = F.ceil(F.col("n_shingles") * percent / 100)
    near = classes.where(F.col("shared") >= F.greatest(F.lit(1), F.floor(F.ceil(least * percent / 100) / 3))).select(F.col("leader").alias("doc_id"), "mark")
    links = copies.union(_near_links(docs, near, size, percent)) if not near.isEmpty() else copies
    roots = connected(links)
    return each.join(roots, F.col("doc_id") == F.col("id"), "left").select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))


def _near_links(docs: DataFrame, near: DataFrame, size: int, percent: int) -> DataFrame:
    """Enough links (a, b) to join up the near copies among some documents."""

    def sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [s.view(np.int64) for s in shingle_sets(frame["text"], size)]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "mark": [_mark(s) for s in found], "elements": found})

    whole = saved(docs.join(near.select("doc_id").distinct(), "doc_id", "left_semi").mapInPandas(sets, "doc_id long, mark long, elements array<long>")
                  .join(near, ["doc_id", "mark"], "left_semi")
                  .select("doc_id", "elements", F.size("elements").alias("n")), "sets")
    each = whole.select("doc_id", "n", F.explode("elements").alias("element"))
    times = each.groupBy("element").agg(F.count("*").alias("times")).where("times > 1")
    least = F.ceil(F.col("n") * percent / 100)
    shared = (each.join(times, "element").groupBy("doc_id", "n").agg(F.collect_list(F.struct("element", "times")).alias("elements"))
              .where(F.size("elements") >= least).withColumn("alone", F.col("n") - F.size("elements")))
    # Elements that no other set has come first in every ordering, so only the rest of the front is kept.
    front = lambda k: F.transform(F.slice(F.array_sort(_ordering(k)), 1, (F.col("n") - least + 1 - F.col("alone")).cast("int")), lambda x: x["element"])
    ties = [F.array_min(F.transform("elements", lambda x, k=k: F.struct(F.xxhash64(x["element"], F.lit(-k)).alias("tie"), x["element"].alias("element"))))["element"] for k in range(1, TIES + 1)]
    fronts = saved(shared.select("doc_id", "n", "alone", *(front(k).alias(f"front{k}") for k in range(ORDERINGS)), F.array(*ties).alias("ties")), "fronts")

    tied = fronts.select("doc_id", F.posexplode("ties").alias("k", "element"))
    smallest = tied.groupBy("k", "element").agg(F.min("doc_id").alias("a"), F.count("*").alias("times")).where("times > 1")
    stars = tied.join(smallest, ["k", "element"]).where("a <> doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    links = saved(_similar(stars, whole, percent), "links")
    roots = connected(links)

    # Elements that the same documents share, such as those of one passage, are one list of documents.
    placed = fronts.select("doc_id", "n", "alone", F.posexplode("front0").alias("at", "element"))
    alike = placed.groupBy("element").agg(F.count("*").alias("times"), F.bit_xor(F.xxhash64("doc_id")).alias("list")).where("times > 1").select("element", "times", "list")
    lists = saved(placed.join(alike, "element").groupBy("list", "times", "doc_id", "n").agg(F.max(F.col("n") - F.col("alone") - F.col("at")).alias("rest")), "lists")

    # Documents outside a list's largest group are first compared with one of that group, which differs by list.
    open_ = _open_lists(lists, roots)
    links = saved(links.union(_similar(open_.where("root <> main.root").select(F.col("main.one").alias("a"), F.col("doc_id").alias("b")).distinct(), whole, percent)), "links")
    open_ = saved(_open_lists(lists, connected(links)), "lists")
    few = open_.where(F.col("times") <= CROWD)
    a, b = few.where("root <> main.root").alias("a"), few.alias("b")
    total = F.ceil((F.col("a.n") + F.col("b.n")) * percent / (100 + percent) - 1e-6)
    pairs = (a.join(b, (F.col("a.list") == F.col("b.list")) & (F.col("a.times") == F.col("b.times")) & (F.col("a.root") != F.col("b.root"))
                    & (F.col("a.rest") >= total) & (F.col("b.rest") >= total))
             .select(F.least("a.doc_id", "b.doc_id").alias("a"), F.greatest("a.doc_id", "b.doc_id").alias("b")).distinct())
    others = [fronts.select(F.col("doc_id").alias(side), *(F.col(f"front{k}").alias(f"{side}{k}") for k in range(1, ORDERINGS))) for side in "ab"]
    pairs = (pairs.join(others[0], "a").join(others[1], "b")
             .where(reduce(Column.__and__, (F.arrays_overlap(f"a{k}", f"b{k}") for k in range(1, ORDERINGS)))).select("a", "b"))
    return links.union(_similar(pairs, whole, percent)).union(_similar_in_crowds(open_.where(F.col("times") > CROWD), whole, percent))


def _open_lists(lists: DataFrame, roots: DataFrame) -> DataFrame:
    """The lists whose documents are in several groups yet, with the largest of these and one of its documents."""
    placed = lists.join(roots, F.col("doc_id") == F.col("id"), "left").withColumn("root", F.coalesce("root", "doc_id")).drop("id")
    groups = (placed.groupBy("list", "times", "root").agg(F.count("*").alias("size"), F.min(F.struct(F.xxhash64("doc_id", "list").alias("tie"), "doc_id")).alias("one"))
              .groupBy("list", "times").agg(F.max(F.struct("size", "root", F.col("one.doc_id").alias("one"))).alias("main"), F.count("*").alias("groups")))
    return placed.join(groups.where("groups > 1"), ["list", "times"])


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, compared whole."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("elements").alias(f"{name}_set"))
    both = F.size(F.array_intersect("a_set", "b_set"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(both * 100 >= (F.size("a_set") + F.size("b_set") - both) * percent).select("a", "b"))


def _similar_in_crowds(crowds: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) from the documents outside a list's largest group to every other group of the list.

    Each task compares two blocks of a list, so its memory is bounded however long the list is.
    """
    blocks_ = F.ceil(F.col("times") / BLOCK).cast("int")
    dealt = (crowds.select("list", "times", "doc_id", "root", (F.col("root") != F.col("main.root")).alias("outside"),
                           F.pmod(F.xxhash64("doc_id"), blocks_).cast("int").alias("block"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks_ - 1)))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids, roots, block = (rows[name].to_numpy() for name in ("doc_id", "root", "block"))
        n = rows["elements"].map(len).to_numpy()
        left = np.flatnonzero(rows["outside"])
        both = _common(np.concatenate(rows["elements"].to_list()), np.repeat(np.arange(len(rows)), n), left, len(rows))
        linked = both * 100 >= (n[left, None] + n - both) * percent
        linked &= roots[left, None] != roots
        if rows["low"].iloc[0] != rows["high"].iloc[0]:
            linked &= block[left, None] != block
        a, b = np.nonzero(linked)
        # One link to a group is enough.
        return pd.DataFrame({"a": ids[left[a]], "b": ids[b], "root": roots[b]}).drop_duplicates(["a", "root"])[["a", "b"]]

    return (dealt.join(sets.select("doc_id", "elements"), "doc_id").groupBy("list", "times", "low", "high")
            .applyInPandas(compare, "a long, b long").distinct())


def _common(elements: np.ndarray, owner: np.ndarray, left: np.ndarray, size: int, width: int = 1024) -> np.ndarray:
    """How many elements each set of `left` has in common with each of the `size` sets."""
    _, column, times = np.unique(elements, return_inverse=True, return_counts=True)
    order = np.argsort(column, kind="stable")
    order = order[times[column[order]] > 1]
    owner, column = owner[order], (np.cumsum(times > 1) - 1)[column[order]]
    both = np.zeros((len(left), size), dtype=np.int64)
    for start in range(0, column[-1] + 1 if len(column) else 0, width):
        a, z = np.searchsorted(column, [start, start + width])
        has = np.zeros((size, width), dtype=np.float32)
        has[owner[a:z], column[a:z] - start] = 1
        both += (has[left] @ has.T).astype(np.int64)
    return both
