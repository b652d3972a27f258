"""From raw documents to packed training sequences, in stages that build on each other.

Each stage is ``(name, function)``; a function takes ``(spark, docs, tables_dir)`` and
returns a DataFrame that is written as Parquet and read again as the next stage's
``docs``. All but the last return the columns of the documents table. Stages lower the
session's number of rows in an Arrow batch to ``BATCH_ROWS``, as whole texts are long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.llm import jobs
from basketcast.llm.boilerplate import drop_site_lines
from basketcast.llm.decontaminate import find_leaks
from basketcast.llm.near_dedup import near_duplicates
from basketcast.llm.packing import pack_documents
from basketcast.llm.quality import score_quality
from basketcast.llm.storage import written


#: Texts that travel to a Python worker at once; a task holds several such batches in memory.
BATCH_ROWS = 1000


def _small_batches(spark: SparkSession) -> None:
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))


def _rows(docs: DataFrame) -> DataFrame:
    """All other columns in place of the texts' ids, so that an operator's verdict needs no join back."""
    return docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("doc_id"), "text")


def _columns(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from rows made by ``_rows``."""
    return rows.select(*[F.col("text") if c == "text" else F.col("doc_id")[c].alias(c) for c in docs.columns])


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    _small_batches(spark)
    model = jobs.quality_model(spark, docs, tables_dir)
    return score_quality(_rows(docs), model).where("score >= 0.5").transform(_columns, docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines their source repeats on over a twentieth of them, but for the first."""
    _small_batches(spark)
    other = F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("other")
    # Near copies are still there, so each line stays once: else no copy of a frequent text would be whole.
    cleaned = drop_site_lines(docs.select(other, "text", "source", "doc_id"), site="source", max_ratio=0.05, keep_first="doc_id")
    n_chars = F.when(F.col("dropped_lines") > 0, F.length("text")).otherwise(F.col("other.n_chars")).cast("long")
    new = {"text": F.col("text"), "n_chars": n_chars}
    return cleaned.select(*[new.get(c, F.col("other")[c]).alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    _small_batches(spark)
    kept = near_duplicates(docs, shingle_words=5, percent=80).where("kept").select(F.col("doc_id").alias("kept_id"))
    chosen = _rows(docs).join(kept, F.col("doc_id.doc_id").eqNullSafe(F.col("kept_id")), "left_semi")
    return _columns(chosen, docs).dropDuplicates(["doc_id", "text"])  # a repeated row is a copy too


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no ten words in a row of a benchmark item."""
    _small_batches(spark)
    leaks = find_leaks(_rows(docs), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return _columns(leaks.where("n_hit = 0"), docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids in sequences of 4096, one row for each piece of a document."""
    _small_batches(spark)
    return pack_documents(docs, jobs.tokenizer())


STAGES = [
    ("quality", keep_good_texts),
    ("site_lines", drop_boilerplate),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir))
    return docs
