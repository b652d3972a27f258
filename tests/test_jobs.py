"""Jobs that write: folder layout, ordering inside outputs, reruns."""

import glob
import os

import pyarrow.parquet as pq

from basketcast.plans import cart, features
from basketcast.sources import versioned


def test_cart_rule_writes_sorted_windows_and_union(spark, data_dir, scratch):
    tables_dir = f"{data_dir}/sf0.01"
    union = cart.cart_rule_prediction(spark, tables_dir, out_dir=scratch)
    windows = versioned.current(spark, f"{scratch}/windows")[0]
    folders = sorted(glob.glob(f"{windows}/window_start=*"))
    assert len(folders) == spark.read.parquet(windows).select("window_start").distinct().count() > 1
    seen = set()
    for folder in folders:
        rows = []
        for f in sorted(glob.glob(f"{folder}/*.parquet")):
            t = pq.read_table(f)
            rows += list(zip(t.column("user_id").to_pylist(), t.column("item_id").to_pylist()))
        assert rows == sorted(rows)
        seen |= set(rows)
    assert {(r[0], r[1]) for r in union.collect()} == seen


def test_behavior_audience_has_one_folder_per_code_and_kind(spark, data_dir, scratch):
    features.behavior_audience(spark, f"{data_dir}/sf0.01", out_dir=scratch)
    path = versioned.current(spark, scratch)[0]
    folders = {os.path.relpath(p, path) for p in glob.glob(f"{path}/behavior=*/kind=*")}
    assert folders == {f"behavior={b}/kind={k}" for b in (1, 2, 3, 4) for k in ("item", "user")}


def test_feature_tables_rerun_replaces_whole(spark, data_dir, scratch):
    tables_dir = f"{data_dir}/sf0.001"
    first = {r["table_name"]: r["row_count"] for r in features.behavior_feature_tables(spark, tables_dir, out_dir=scratch).collect()}
    before = versioned.current(spark, f"{scratch}/user")[0]
    second = {r["table_name"]: r["row_count"] for r in features.behavior_feature_tables(spark, tables_dir, out_dir=scratch).collect()}
    after = versioned.current(spark, f"{scratch}/user")[0]
    assert first == second and before != after
    assert spark.read.parquet(after).count() == first["user"]
