"""Stages of the corpus pipeline.  All texts are made up for the tests."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from corpus_pipeline import keep_one_of_each_class
from pyspark.sql import functions as F


def test_one_row_of_each_class_stays_whatever_its_id(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(None, text("a")), (None, text("b")), (7, text("c")), (7, text("c")), (7, text("d")), (9, text("e")), (8, text("e") + " more"), (None, text("e"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = keep_one_of_each_class(spark, docs, "")
    assert left.columns == docs.columns
    assert Counter((r["doc_id"], r["text"][:2]) for r in left.collect()) == Counter([(None, "a0"), (None, "b0"), (7, "c0"), (7, "d0"), (8, "e0")])


# Made-up prose in which no run of three words comes twice.
PROSE = (
    "The old mill by the river stopped turning long ago, but people still bring their bread to the stone oven behind it. "
    "Every Saturday a few neighbours light the fire before dawn and talk about the weather, their children and the price of flour. "
    "When the first loaves come out, somebody always burns a finger and somebody else laughs. Nobody remembers who started this, "
    "yet all of them would miss it if one winter the oven stayed cold."
)


def test_good_prose_stays_and_columns_are_untouched(spark):
    rows = [(1, PROSE, "en", "own", 7), (2, "buy now " * 80, "en", "own", 8), (3, None, None, None, None), (4, PROSE, None, "own", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, KEPT string, n_tokens int")
    left = corpus_pipeline.keep_good_text(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(tuple(r) for r in left.collect()) == [rows[0], rows[3]]
    assert corpus_pipeline.keep_good_text(spark, docs.limit(0), "").count() == 0


def test_only_long_passages_of_the_benchmark_count(spark, tmp_path):
    item = "Which of these seven made-up rivers flows north into the cold sea?"
    items = [("a", item), ("b", "True or false"), ("c", "oven"), ("d", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [PROSE, f"Quiz: {item.upper()} {PROSE}", "true or false", None, "which of these seven rivers"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, hit_words int")
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted((r["doc_id"], r["hit_words"]) for r in left.collect()) == [(0, 0), (2, 2), (3, 3), (4, 4)]


def test_all_stages_in_turn(spark, tmp_path):
    spark.createDataFrame([("a", "ten words " * 9)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, f"{PROSE} Write to nobody@example.com.", "en"), (2, f"{PROSE} Write to nobody@example.com.", "en"), (3, f"{PROSE} " + "ten words " * 9, "en"), (4, "", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("source", F.lit("x")).withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    (left,) = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert left["doc_id"] == 1 and left["text"].endswith("Write to <EMAIL>.") and left["round_trip"]
    assert left["n_chars"] == len(left["text"]) and left["n_pieces"] == len(left["piece_ids"])
