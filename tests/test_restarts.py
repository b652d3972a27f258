"""Jobs over multi-part tables, in later applications and on a grown history."""

import subprocess
import sys
from datetime import datetime

import pytest

from basketcast.operators.features import item_behavior_counts
from basketcast.plans import ingest, streams
from basketcast.sources import schemas, tables


@pytest.fixture
def parts_dir(spark, data_dir, scratch):
    """The smallest tables, with the log and the delivery as folders of several files."""
    for name in ("behavior_log", "log_lines", "item_catalog"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


@pytest.mark.parametrize("job", [streams.streaming_log_ingest, streams.streaming_pair_behavior_counts, streams.streaming_cart_not_bought])
def test_streams_read_files_and_folders_alike(spark, data_dir, parts_dir, job):
    single, several = (sorted(map(str, job(spark, d).collect())) for d in (f"{data_dir}/sf0.001", parts_dir))
    assert single and single == several


def test_a_later_application_finds_the_job_folder(scratch):
    code = (
        "from basketcast.session import build_session, job_dir\n"
        f"s = build_session(master='local[1]', conf={{'spark.ui.enabled': 'false', 'spark.checkpoint.dir': {scratch!r}}})\n"
        "print('DIR', job_dir(s, 'job', '/tables'))\n"
    )
    runs = [subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True) for _ in range(2)]
    found = {r.stdout.rpartition("DIR ")[2].strip() for r in runs}
    assert len(found) == 1 and found.pop().startswith(scratch)


def test_merges_read_new_files_and_count_events_once(spark, scratch):
    # Events made up for this test.
    def add(table, *items, mode="append"):
        rows = [(1, i, 1, None, 5, datetime(2014, 12, 1, h)) for i, h in items]
        spark.createDataFrame(rows, schemas.BEHAVIOR_LOG).coalesce(1).write.mode(mode).parquet(f"{scratch}/{table}")

    def merge():
        read = []

        def reader(*paths):
            read.extend(paths)
            return spark.read.schema(schemas.BEHAVIOR_LOG).parquet(*paths)

        tables = [f"{scratch}/history", f"{scratch}/delivery"]
        path = ingest.merge_item_counts(spark, f"{scratch}/state", dict.fromkeys(tables, reader))
        expected = item_behavior_counts(spark.read.parquet(*tables)).select("item_id", "n_b1")
        assert sorted(spark.read.parquet(f"{path}/counts").select("item_id", "n_b1").collect()) == sorted(expected.collect())
        return path, read

    add("history", (1, 1), (2, 1))
    add("delivery", (3, 1), (4, 1))
    first, read = merge()
    assert read == [f"{scratch}/history", f"{scratch}/delivery"]
    assert merge() == (first, [])
    add("history", (3, 1), (1, 2), (1, 2))  # the first of them came with the delivery before
    second, read = merge()
    assert second != first and len(read) == 1 and "/history/part-" in read[0]
    add("delivery", (1, 5))  # later than all others
    assert len(merge()[1]) == 1
    add("history", (2, 1), mode="overwrite")  # events that were counted are gone
    assert merge()[1] == [f"{scratch}/history", f"{scratch}/delivery"]


def test_readers_check_columns_types_and_hours(spark, data_dir, scratch):
    log = spark.read.parquet(f"{data_dir}/sf0.001/behavior_log.parquet")
    log.drop("geohash").write.parquet(f"{scratch}/missing")
    log.withColumn("user_id", log.user_id.cast("string")).write.parquet(f"{scratch}/typed")
    for name, column in (("missing", "geohash"), ("typed", "user_id")):
        with pytest.raises(ValueError, match=column):
            tables.read_behavior_log(spark, f"{scratch}/{name}", check=True)
    late = log.limit(1).selectExpr("user_id", "item_id", "behavior", "geohash", "category_id", "ts + interval 0.5 seconds AS ts")
    late.write.parquet(f"{scratch}/late")
    with pytest.raises(Exception, match="whole hour"):
        tables.read_behavior_log(spark, f"{scratch}/late", check=True).collect()
