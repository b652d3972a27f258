"""Sources and sinks round-trip rows and types; versioned tables replace whole."""

import datetime as dt

from basketcast.sources import tables, versioned


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_versioned_replace_is_whole(spark, scratch):
    table = f"{scratch}/t"
    assert versioned.current(spark, table) is None
    versioned.commit(spark.range(3), table)
    versioned.commit(spark.range(5), table)
    assert versioned.read(spark, table).count() == 5
    # A write that stops before its commit record stays invisible.
    spark.range(100).write.parquet(f"{table}/data/99999999999999999999-unfinished")
    assert versioned.read(spark, table).count() == 5


def test_behavior_log_checks_fail_bad_rows(spark):
    bad = spark.createDataFrame([(1, 2, 7, None, 3, dt.datetime(2014, 12, 1, 5))], "user_id long, item_id long, behavior int, geohash string, category_id long, ts timestamp_ntz")
    try:
        tables.check_behavior_log(bad).collect()
    except Exception as e:
        assert "behavior" in str(e)
    else:
        raise AssertionError("expected a failure")
    off_hour = spark.createDataFrame([(1, 2, 1, None, 3, dt.datetime(2014, 12, 1, 5, 30))], bad.schema)
    try:
        tables.check_behavior_log(off_hour).collect()
    except Exception as e:
        assert "hour" in str(e)
    else:
        raise AssertionError("expected a failure")


def test_csv_log_with_header(spark, scratch):
    import os

    os.makedirs(f"{scratch}/h")
    # Made up for the test: a delivered file with a header line.
    with open(f"{scratch}/h/part.csv", "w") as fh:
        fh.write("user_id,item_id,behavior,geohash,category_id,ts\n1,2,3,,4,2014-12-01 05\n5,6,4,ab,7,2014-12-02 23\n")
    log = tables.read_behavior_log(spark, f"{scratch}/h", fmt="csv", header=True, check=True)
    assert rows_of(log) == [(1, 2, 3, None, 4, dt.datetime(2014, 12, 1, 5)), (5, 6, 4, "ab", 7, dt.datetime(2014, 12, 2, 23))]
    try:
        tables.read_behavior_log(spark, f"{scratch}/h", fmt="csv").collect()
    except Exception:
        pass
    else:
        raise AssertionError("a header read as data must fail")
