"""Parsing delivered log text: every rule, and the order reasons are reported in."""

import datetime as dt

import pytest

from basketcast.plans import ingest
from basketcast.sources import schemas

# Made up for the test: good lines and lines broken in each way a delivery can be.
LINES = [
    (1, "1,2,3,,4,2014-12-01 05", None),
    (2, "1,2,4,ab12,4,2014-12-01 23\r", None),
    (3, "﻿7,8,1,,9,2014-11-18 00", None),
    (4, "user_id,item_id,behavior,geohash,category_id,time", "user_id"),
    (5, "", "field_count"),
    (6, "1,2,3,4,2014-12-01 05", "field_count"),
    (7, "1,2,3,,4,2014-12-01 05,x", "field_count"),
    (8, "1,2,5,,4,2014-12-01 05", "behavior"),
    (9, "1,2,buy,,4,2014-12-01 05", "behavior"),
    (10, "1,2,3,,4,2014/12/01 05", "ts"),
    (11, "1,2,3,,4,2014-02-30 05", "ts"),
    (12, "1,2,3,,4,2014-12-01 24", "ts"),
    (13, " 1,2,3,,4,2014-12-01 05", "user_id"),
    (14, "1,,3,,4,2014-12-01 05", "item_id"),
    (15, "1,２,3,,4,2014-12-01 05", "item_id"),
    (16, "1,2,3,,4 ,2014-12-01 05", "category_id"),
    (17, "1,2,3,,4,2014-12-01 05" + "z" * 5000, "ts"),
    (18, "1,2,3,,4,2014-12-01 05" + ",junk" * 1000, "field_count"),
    (19, "99999999999999999999,2,3,,4,2014-12-01 05", "user_id"),
    (20, "1,2,3,,4,2014-12-01 05\r\r", "ts"),
    (21, "-1,2,3,,4,2014-12-01 05", "user_id"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([(i, "actions_20141201_00.csv", t) for i, t, _ in LINES], schemas.LOG_LINES)


def test_delivery_rerun_replaces_whole(spark, lines, scratch):
    first = ingest.ingest_delivery(lines, scratch, "d1")
    second = ingest.ingest_delivery(lines, scratch, "d1")
    assert first != second
    from basketcast.sources import versioned

    current = versioned.current(spark, f"{scratch}/delivery=d1")[0]
    assert current == second
    assert spark.read.parquet(current).where("outcome = 'typed'").count() == 3
    assert spark.read.parquet(current).where("outcome = 'rejected'").count() == len(LINES) - 3


def test_ingest_table_reads_every_delivery_once(spark, lines, scratch):
    ingest.ingest_delivery(lines, scratch, "d1")
    ingest.ingest_delivery(lines, scratch, "d2")
    ingest.ingest_delivery(lines, scratch, "d1")
    typed = ingest.read_ingest_table(spark, scratch)
    assert typed.count() == 6
    rejected = ingest.read_ingest_table(spark, scratch, "rejected")
    assert rejected.count() == 2 * (len(LINES) - 3)
    assert ingest.read_ingest_table(spark, f"{scratch}/none").count() == 0
