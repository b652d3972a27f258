"""The corpus jobs: each applies one operator to a whole table of a folder.

Every job takes a session and the folder of ``<name>.parquet`` tables. Written
intermediates go below the session's shared folder, a new one for each run.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.llm import (
    boilerplate,
    decontaminate,
    licenses,
    manifest,
    near_dedup,
    negatives,
    ngrams,
    packing,
    quality,
    repeats,
    search,
    tokenfiles,
    topk,
    vectors,
)
from basketcast.llm.encoder import Encoder
from basketcast.session import shared_dir

#: The id that closes a document in token files and packed sequences.
END_ID = 2


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer() -> Encoder:
    """The tokenizer of token files and packed sequences, from the folder that TOKENIZER_DIR names."""
    return Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), END_ID)


def _new_folder(spark: SparkSession, job: str) -> str:
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex}"


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and report what a reader finds in them."""
    path = _new_folder(spark, "token-files")
    tokenfiles.write_token_files(_table(spark, tables_dir, "documents"), path, tokenizer())
    return tokenfiles.read_token_files(spark, path)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer(), with_ids=False)


def license_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices and expressions of every document."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat passages of benchmark items, and of which."""
    found = decontaminate.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_dedup.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, percent=85)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier in the corpus."""
    found = repeats.repeated_strings(_table(spark, tables_dir, "documents"), size=100)
    n_spans = F.size("removed").cast("long").alias("n_spans")
    return found.select("doc_id", "n_bytes", "n_removed", n_spans, "kept_sha256")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return vectors.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"), threshold=0.95)


def _held_out() -> Column:
    """A third of the documents, by a checksum of their ids: never a source of labels."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1


def quality_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> quality.QualityModel:
    """A model trained on ``docs`` with the texts that the labels table calls good as the trusted ones."""
    trusted = _table(spark, tables_dir, "labels").where("quality = 1").where(~_held_out())
    return quality.train_on_tables(docs.where(~_held_out()), trusted)[0]


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from trusted and unlabelled ones."""
    docs = _table(spark, tables_dir, "documents")
    scored = quality.score_quality(docs, quality_model(spark, docs, tables_dir))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_without_site_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on over a twentieth of its documents."""
    return boilerplate.drop_site_lines(_table(spark, tables_dir, "documents"), site="source", max_ratio=0.05)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How predictable every document is from the runs of up to three words of all others."""
    return ngrams.language_scores(_table(spark, tables_dir, "documents"))


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """For every hundredth vector, rows of other labels that score almost as high as its closest own ones."""
    return negatives.hard_negatives(vectors, search.divisible(100))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth one."""
    return topk.top_k(_table(spark, tables_dir, "embeddings"), search.divisible(50))


def changed_rows(rows: DataFrame, present: DataFrame, columns: list[str]) -> DataFrame:
    """Write the manifest of ``rows`` and check ``present``, a later copy of them, against it."""
    path = _new_folder(rows.sparkSession, "manifest")
    manifest.write_manifest(rows, path, columns)
    return manifest.verify_manifest(present, path, columns)
