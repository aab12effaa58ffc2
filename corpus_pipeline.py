"""Prepares a corpus of documents for training, stage by stage.

Each stage reads the Parquet that the one before it wrote, so a lost executor
costs no more than the current stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.benchmark_leaks import add_benchmark_leaks
from civicflow.llm.near_duplicates import near_duplicate_classes
from civicflow.llm.personal_data import redact_personal_data
from civicflow.llm.pieces import add_pieces
from civicflow.llm.quality import add_quality
from civicflow.llm.queries import read, tokenizer_file
from civicflow.session import run_dir

VOCABULARY = "piece_bpe_32k.model"
# Columns that the stages read; letters, digits and other characters of words.
READ = ("doc_id", "text", "lang")
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
LEAKED_WORDS = 10


def passing(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: Column | str) -> DataFrame:
    """Rows of ``docs`` that meet a condition on the columns that ``judge``
    adds.  All columns come back as they were, also those with such a name."""
    names = {c: c if c in READ else f"_own_{i}" for i, c in enumerate(docs.columns)}
    judged = judge(docs.select(*(F.col(f"`{c}`").alias(name) for c, name in names.items())))
    return judged.filter(condition).select(*(F.col(name).alias(c) for c, name in names.items()))


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep.  Null and empty texts go; each row
    is judged alone, so repeated rows stay or go together."""
    return passing(docs, lambda rows: add_quality(rows, tokenizer_file(VOCABULARY)), "kept")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each class of near copies, one row: that with the smallest id.

    Ids may be null or repeated, so rows are told apart by a number of their
    own, which is written with them to stay the same whenever they are read.
    """
    folder = run_dir(spark, "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder)
    rows = spark.read.parquet(folder)
    classes = near_duplicate_classes(rows, key="_row").select(F.col("doc_id").alias("_row"), "class_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    first = rows.select("_row", "doc_id").join(classes, "_row").groupBy("class_id").agg(F.min(order).alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without ten consecutive words of a benchmark item.  Items of
    fewer words, like a name or "true or false", stand in many clean documents
    and prove nothing.  Null and empty texts stay."""
    items = read(spark, sf_dir, "benchmark").filter(F.regexp_count("text", F.lit(WORD)) >= LEAKED_WORDS)
    return passing(docs, lambda rows: add_benchmark_leaks(rows, items), F.size("hit_words") == 0)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return redact_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their SentencePiece ids."""
    return add_pieces(docs, tokenizer_file(VOCABULARY))


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", hide_personal_data),
    ("sentence pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents; returns those left with their ids."""
    folder = run_dir(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
