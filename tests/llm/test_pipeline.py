"""The stages of the corpus pipeline on odd rows, clashing column names and empty tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from basketcast.llm.storage import written

# Names that operators use themselves.
CLASHING = ["row", "kept_id", "kept", "dropped_lines", "score", "n_hit", "other", "page", "site", "set_id"]


@pytest.fixture
def tables(spark, texts, scratch):
    """A folder of small tables; a benchmark item repeats the text of document 21."""
    docs = texts.select("doc_id", "text", F.lit("en").alias("lang"), "source", F.length("text").cast("long").alias("n_chars"))
    docs.withColumns({c: F.lit(7) for c in CLASHING}).write.parquet(f"{scratch}/documents.parquet")
    docs.select("doc_id", F.when(F.col("doc_id") % 2 == 0, 1).alias("quality")).write.parquet(f"{scratch}/labels.parquet")
    docs.where("doc_id = 21").select(F.lit(1).alias("item_id"), "text").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_stages_keep_columns_and_take_effect(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[1:]:
        before, docs = docs, written(stage(spark, docs, tables))
        seen[name] = {r.doc_id for r in before.select("doc_id").collect()} - {r.doc_id for r in docs.select("doc_id").collect()}
        if name != "packing":
            assert docs.columns == columns
            assert docs.where(" OR ".join(f"{c} != 7" for c in CLASHING)).isEmpty()
    assert not seen["site_lines"] and not seen["packing"]
    assert len(seen["near_duplicates"]) >= 10  # the near copies of one text
    assert 21 in seen["decontamination"]


def test_rejected_texts_go(spark, tables, monkeypatch):
    monkeypatch.setattr(corpus_pipeline.jobs, "quality_model", lambda *args: None)
    monkeypatch.setattr(corpus_pipeline, "score_quality", lambda docs, model: docs.select("doc_id", "text", (F.length("text") % 2).alias("score")))
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = corpus_pipeline.keep_good_texts(spark, docs, tables)
    assert kept.columns == docs.columns
    assert kept.count() == docs.where("length(text) % 2 = 1").count()


def test_empty_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, tables))
        assert docs.isEmpty()
