"""Streaming jobs: results equal the batch queries, late rows count, restarts resume."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from basketcast.operators import cart, features
from basketcast.streaming import ingest, log_stream, upsert

KEY = ["user_id", "item_id"]
from tests.fixtures import catalog_df, hour, log_df


def write_arrival(folder, name, rows):
    """One arriving file of log rows, written flat into the watched folder."""
    os.makedirs(folder, exist_ok=True)
    table = pa.table(
        {
            "user_id": pa.array([r[0] for r in rows], pa.int64()),
            "item_id": pa.array([r[1] for r in rows], pa.int64()),
            "behavior": pa.array([r[2] for r in rows], pa.int32()),
            "geohash": pa.array([r[3] for r in rows], pa.string()),
            "category_id": pa.array([r[4] for r in rows], pa.int64()),
            "ts": pa.array([hour(r[5]) for r in rows], pa.timestamp("us")),
        }
    )
    pq.write_table(table, f"{folder}/{name}.parquet")


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


# Made up for the test: a pair carted early whose buy arrives late, and a late cart.
EARLY = [(1, 10, 3, None, 100, "2014-12-10 10"), (2, 11, 3, None, 100, "2014-12-11 10"), (2, 12, 1, None, 200, "2014-12-12 10")]
LATE = [(1, 10, 4, None, 100, "2014-11-30 10"), (3, 12, 3, None, 200, "2014-11-20 01"), (2, 11, 3, None, 100, "2014-12-11 10")]


def test_cart_stream_handles_late_rows_and_restarts(spark, scratch):
    catalog = catalog_df(spark)
    src = f"{scratch}/src"
    write_arrival(src, "a0", EARLY)
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"

    def run():
        stream = log_stream.read_log_stream(spark, src, pattern="*.parquet")
        q = log_stream.start_cart_not_bought(stream, catalog, table, ckpt)
        q.awaitTermination()

    run()
    first = {(r[0], r[1]) for r in upsert.read_upserted(spark, table, KEY, log_stream.PAIRS_SCHEMA).collect()}
    assert first == {(1, 10), (2, 11)}
    # Stop, more rows arrive (a late buy and a late cart), restart from the checkpoint.
    write_arrival(src, "a1", LATE)
    run()
    final = {(r[0], r[1]) for r in upsert.read_upserted(spark, table, KEY, log_stream.PAIRS_SCHEMA).collect()}
    batch = cart.restrict_to_catalog(cart.cart_not_bought(log_df(spark, EARLY + LATE)), catalog)
    assert final == {(r[0], r[1]) for r in batch.collect()} == {(2, 11), (3, 12)}


def test_pair_counts_stream_equals_batch_across_restarts(spark, scratch):
    from tests.fixtures import LOG_ROWS

    src, table, ckpt = f"{scratch}/src", f"{scratch}/table", f"{scratch}/ckpt"
    chunks = [LOG_ROWS[:5], LOG_ROWS[5:11], LOG_ROWS[11:] + LOG_ROWS[:2]]
    for n, chunk in enumerate(chunks):
        write_arrival(src, f"a{n}", chunk)
        stream = log_stream.read_log_stream(spark, src, pattern="*.parquet", max_files=1)
        log_stream.start_pair_counts(stream, table, ckpt).awaitTermination()
        if n == 1:
            upsert.compact(spark, table, KEY, log_stream.COUNTS_SCHEMA)
    # A run with nothing new changes nothing.
    stream = log_stream.read_log_stream(spark, src, pattern="*.parquet")
    log_stream.start_pair_counts(stream, table, ckpt).awaitTermination()
    got = rows_of(upsert.read_upserted(spark, table, KEY, log_stream.COUNTS_SCHEMA).select("user_id", "item_id", "n_b1", "n_b2", "n_b3", "n_b4"))
    expected = rows_of(features.pair_behavior_counts(log_df(spark, LOG_ROWS + LOG_ROWS[:2])))
    assert got == expected


def test_line_ingest_stream_is_exactly_once(spark, scratch):
    src = f"{scratch}/lines"
    os.makedirs(src)
    # Made up for the test: two good lines, one header and one line delivered twice.
    for n, batch in enumerate([["1,2,3,,4,2014-12-01 05", "user,item,behavior,geohash,category,time"], ["5,6,4,,7,2014-12-02 06", "1,2,3,,4,2014-12-01 05"]]):
        table = pa.table(
            {
                "line_id": pa.array([10 * n + k for k in range(len(batch))], pa.int64()),
                "file_name": pa.array([f"actions_20141201_0{n}.csv"] * len(batch)),
                "line": pa.array(batch),
            }
        )
        pq.write_table(table, f"{src}/d{n}.parquet")
        paths = ingest.IngestPaths(f"{scratch}/log", f"{scratch}/quarantine", f"{scratch}/ckpt")
        ingest.run_ingest(spark, src, paths)
    ingest.run_ingest(spark, src, paths)
    typed = sorted(r["line_id"] for r in spark.read.parquet(paths.log_table).collect())
    rejects = [(r["line_id"], r["reason"]) for r in spark.read.parquet(paths.quarantine).collect()]
    assert typed == [0, 10, 11]
    assert rejects == [(1, "user_id")]


def test_upsert_table_replays_deletes_and_compacts(spark, scratch):
    schema = "user_id long, item_id long, n long"
    from pyspark.sql import types as T

    table_schema = T.StructType.fromDDL(schema)
    table = f"{scratch}/upserts"
    def keep_positive(df):
        return df.where("n > 0")

    apply = upsert.upsert_batch(table, KEY, table_schema, keep_positive, compact_every=3)

    def batch(rows):
        return spark.createDataFrame(rows, schema)

    apply(batch([(1, 1, 5), (1, 2, 3)]), 0)
    apply(batch([(1, 2, 0), (2, 1, 7)]), 1)   # (1, 2) no longer qualifies
    apply(batch([(1, 2, 0), (2, 1, 7)]), 1)   # the same batch replayed after a failure
    upsert.compact(spark, table, KEY, table_schema)
    apply(batch([(1, 1, 6)]), 2)   # the third batch also compacts
    apply(batch([(3, 3, 1)]), 3)
    got = sorted(tuple(r) for r in upsert.read_upserted(spark, table, KEY, table_schema).collect())
    assert got == [(1, 1, 6), (2, 1, 7), (3, 3, 1)]
