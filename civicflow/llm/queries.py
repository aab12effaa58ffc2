"""The package's queries over a folder of tables: each takes the session and
the folder, and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import benchmark_leaks, near_duplicates, personal_data, pieces, quality, shards, token_files, toxicity, web_archive
from civicflow.llm.repeated_passages import remove_repeated_passages
from civicflow.session import run_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to web archives and lists the records read back."""
    packages = web_archive.write_archives(read(spark, folder, "pages"), run_dir(spark, "archives"))
    return web_archive.read_archives(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "target_uri")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its class of near copies."""
    return near_duplicates.near_duplicate_classes(read(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data in each document, and a digest of those of the
    four kinds that a plain pattern defines."""
    base = ("email", "ip", "card", "phone")
    found = personal_data.add_personal_spans(read(spark, folder, "documents").select("doc_id", "text")).drop("text")
    spans = F.col("personal_spans")
    of = lambda kinds: F.filter(spans, lambda s: s["kind"].isin(*kinds))
    joined = lambda x: F.array_join(F.transform(x, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(joined(of(base)), 256).alias("base_sha256"),
        joined(spans).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat a benchmark passage."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = benchmark_leaks.add_benchmark_leaks(docs, read(spark, folder, "benchmark"))
    hits = F.size("hit_words").cast("long")
    return found.select(
        "doc_id",
        "n_words",
        hits.alias("n_hit"),
        F.size("leaked_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaked_items", ","), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents to eight shards of near equal bytes and lists each
    one's place."""
    written = shards.write_shards(read(spark, folder, "documents"), run_dir(spark, "shards"))
    return written.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of 200 bytes, and a digest
    of the rest."""
    left = remove_repeated_passages(read(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document and whether it is kept."""
    return quality.add_quality(read(spark, folder, "documents").select("doc_id", "text", "lang"), tokenizer_file("piece_bpe_32k.model")).drop("text", "lang")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of each document, and whether they decode to it."""
    return pieces.add_pieces(read(spark, folder, "documents").select("doc_id", "text"), tokenizer_file("piece_bpe_32k.model")).drop("text")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token ids of all documents to directly addressable files and
    lists each document's ids as read back."""
    vocabulary = tokenizer_file("word_bpe_49k.json")
    manifest = token_files.write_token_files(
        read(spark, folder, "documents"), run_dir(spark, "tokens"), lambda: token_files.open_tokenizer(vocabulary).encode, end_id=2
    )
    return token_files.read_token_files(manifest)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document.  A fifth of the documents, by a hash
    of the id, keep their labels to themselves, so the scores can be tested."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5) == 0
    labels = read(spark, folder, "labels").filter(~held_out)
    scored = toxicity.add_toxicity(read(spark, folder, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
