"""All stages of the corpus pipeline over a few documents made up for the test."""

import random

import corpus_pipeline


def prose(seed, n=60):
    pick = random.Random(seed)
    return " ".join(pick.choice("river stone garden winter letter music window harvest village morning paper bridge".split()) + str(pick.randrange(50)) for _ in range(n))


def test_stages_drop_copies_and_leaks_and_keep_the_rest(spark, ranks, tmp_path):
    passage = prose(1, 12)
    rows = [(1, prose(2)), (2, prose(2)), (3, prose(2) + " \n"), (4, prose(3)), (4, prose(3)), (5, prose(4)), (6, prose(4) + " end"),
            (7, prose(5) + " " + passage), (8, None), (9, ""), (10, prose(6)), (None, prose(7)),
            (None, prose(8)), (None, prose(8) + " end"), (None, prose(6)), (None, prose(4) + " more"), (None, prose(9) + " " + passage)]
    spark.createDataFrame([(*r, "en", 1) for r in rows], "doc_id long, text string, lang string, kept int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 0), (4, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in got if r.doc_id is not None) == [3, 4, 5, 8, 10]
    assert sum(r.doc_id is None for r in got) == 2
    assert all((r.n_tokens > 0) == (r.doc_id != 8) for r in got)


def test_stages_take_empty_tables(spark, ranks, tmp_path):
    for name, columns in {"documents": "doc_id long, text string", "benchmark": "item_id string, text string", "labels": "doc_id long, toxic int"}.items():
        spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
