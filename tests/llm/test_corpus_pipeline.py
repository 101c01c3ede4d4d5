"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import corpus_pipeline


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_repetitive_texts_are_dropped_and_short_ones_kept(spark):
    varied = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    rows = [(1, varied), (2, "we sell the best tea " * 12), (3, "a short and sound text"), (4, "so it goes " * 4), (5, " \n"), (6, None)]
    kept = corpus_pipeline.drop_poor(spark, _docs(spark, rows), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]


def test_one_row_of_each_group_of_copies_stays(spark):
    """Ids are repeated and missing on purpose."""
    one, two, three = (" ".join(f"{name}{i}" for i in range(40)) for name in ("river", "market", "letter"))
    rows = [(5, one), (5, one), (3, two), (7, two), (7, three), (None, one), (None, "only here"), (None, None), (None, None)]
    kept = corpus_pipeline.drop_near_copies(spark, _docs(spark, rows), "").collect()
    want = [(5, one), (3, two), (7, three), (None, "only here"), (None, None), (None, None)]
    assert sorted(map(tuple, kept), key=str) == sorted(want, key=str)


def test_only_rows_with_a_leak_go(spark, tmp_path):
    """Ids are repeated and missing on purpose, and columns are named like those that the stages use."""
    leak, sound = " ".join(f"secret{i}" for i in range(12)), "a sound text about rivers"
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, "see " + leak), (1, sound), (None, leak), (None, sound), (None, None)]
    docs = spark.createDataFrame([(i, t, "row", "score") for i, t in rows], "doc_id long, text string, row string, score string")
    kept = corpus_pipeline.drop_leaks(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(i, t, "row", "score") for i, t in rows if t in (sound, None)], key=str)


def test_toxic_documents_go_and_a_score_column_stays(spark, tmp_path):
    """Invented words stand for abuse."""
    texts = [("blorf you " if i % 2 else "kind words ") + f"about topic{i % 7}" for i in range(400)]
    spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {(r.doc_id % 2, r.score) for r in kept.collect()} == {(0, "mine")} and kept.count() == 200
