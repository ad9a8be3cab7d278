"""Filters of the corpus pipeline on rows with null and repeated ids. All texts are made up."""

from __future__ import annotations

import numpy as np

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _rows(texts):
    return [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in texts]


def test_toxic_rows_go_whatever_their_id(spark, tmp_path):
    rng = np.random.default_rng(4)
    vocabulary = ["".join(rng.choice(list("aeioulmnrst"), 6)) for _ in range(300)]

    def text(toxic):
        words = list(rng.choice(vocabulary, 60))
        if toxic:
            words[10], words[30] = "blockhead", "nincompoop"
        return " ".join(words)

    learned = [(k, text(k % 3 == 0)) for k in range(300)]
    odd = [(None, text(True)), (None, text(False)), (900, text(True)), (900, text(False)), (901, None), (None, "")]
    spark.createDataFrame([(k, 1, int(k % 3 == 0)) for k in range(300)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame(_rows(learned + odd), SCHEMA).repartition(3)
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    left = {(r.doc_id, r.text) for r in kept.collect()}
    assert [row in left for row in odd] == [False, True, False, True, True, True]


def test_one_of_each_group_stays_whatever_its_id(spark, tmp_path):
    a, b = (" ".join(f"{letter}{k}" for k in range(60)) for letter in "ab")
    rows = [(None, a), (None, a), (7, a + " more"), (7, b), (7, b), (8, None), (None, None), (9, "")]
    docs = spark.createDataFrame(_rows(rows), SCHEMA).repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    texts = sorted((r.text or "")[:2] for r in kept.collect())
    assert texts == ["", "", "", "a0", "b0"]
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), str(tmp_path)).count() == 0
