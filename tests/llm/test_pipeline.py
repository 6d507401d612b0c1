"""Stages of the corpus pipeline on small made-up tables with odd rows."""

from __future__ import annotations

import corpus_pipeline as pipeline
from tests.llm.test_corpus_operators import sentence

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA)


def test_one_copy_stays_and_other_texts_under_its_id_too(spark):
    copy, own = sentence(1, 80), sentence(2, 80)
    rows = [(1, copy), (2, copy), (2, own), (3, own + " end"), (None, copy), (None, sentence(3, 80)), (4, None), (5, ""),
            (6, "again"), (6, "again")]
    got = pipeline.keep_one_copy(spark, table(spark, rows), "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in got) == sorted(
        [(1, copy), (2, own), (0, sentence(3, 80)), (4, ""), (5, ""), (6, "again")])


def test_boilerplate_goes_and_lengths_follow(spark):
    rows = [(i, f"{sentence(i, 20)}\nAll prices include tax here") for i in range(20)]
    got = pipeline.drop_boilerplate(spark, table(spark, rows), "").collect()
    assert all(r.text == sentence(r.doc_id, 20) and r.n_chars == len(r.text) for r in got) and len(got) == 20


def test_documents_with_benchmark_items_go(spark, scratch):
    item = sentence(7, 40)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, f"{sentence(8, 30)} {item}"), (2, sentence(9, 60)), (None, item), (None, "clean text"), (3, None)]
    got = pipeline.drop_benchmark_leaks(spark, table(spark, rows), scratch).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in got) == [(0, "clean text"), (2, sentence(9, 60)), (3, "")]


def test_rejected_documents_go_and_the_mix_repeats_no_text_more_than_twice(spark, scratch):
    good, bad = [(i, sentence(i, 60)) for i in range(40)], [(100 + i, "$$ !! ## " * 20) for i in range(40)]
    spark.createDataFrame([(i, int(i < 100)) for i, _ in good + bad], "doc_id long, quality int").write.parquet(
        f"{scratch}/labels.parquet")
    kept = pipeline.keep_good_documents(spark, table(spark, good + bad), scratch)
    assert {r.doc_id for r in kept.collect()} == set(range(40))
    mixed = pipeline.mix_to_weights(spark, kept, scratch).groupBy("doc_id").count().collect()
    assert mixed and all(r["count"] <= 2 for r in mixed)
