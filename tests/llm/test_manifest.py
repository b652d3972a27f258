"""Manifests against a plain recomputation of every hash."""

import hashlib

import pytest
from pyspark.sql import functions as F

from basketcast.llm.manifest import verify_manifest, write_manifest

COLUMNS = ["doc_id", "source", "text"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def levels(hashes: list[str]) -> list[list[str]]:
    out = [hashes]
    while len(out[-1]) > 1:
        out.append([sha("".join(out[-1][i : i + 16])) for i in range(0, len(out[-1]), 16)])
    return out


def beside(tree: list[list[str]], place: int):
    for level in tree[:-1]:
        run, at = level[place // 16 * 16 :][:16], place % 16
        yield "".join(run[:at]), "".join(run[at + 1 :])
        place //= 16


def expected(rows: list[tuple], changed: dict) -> set[tuple]:
    key = lambda v: (v is not None, v or 0)
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    of = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (key(r[0]), leaf(r))) for s in sources}
    trees = {s: levels([leaf(r) for r in of[s]]) for s in sources}
    crown = levels([trees[s][-1][0] for s in sources])
    out = set()
    for number, source in enumerate(sources):
        for place, row in enumerate(of[source]):
            folded, proof = leaf(changed.get(row, row)), ""
            for left, right in [*beside(trees[source], place), *beside(crown, number)]:
                folded, proof = sha(left + folded + right), proof + left + right
            root = crown[-1][0]
            out.add((row[0], source, leaf(row), trees[source][-1][0], root, sha(proof), folded, folded == root))
    return out


def made_up_rows() -> list[tuple]:
    """One large source, a null one, 18 small ones, null and repeated ids, empty, null and long texts."""
    rows = [(i, "big", f"Text {i}") for i in range(300)] + [(i, None, "É" * i) for i in range(17)]
    rows += [(1000 + i, f"é{i}" if i % 2 else f"Z{i}", None) for i in range(18)]
    return rows + [(None, "big", "no id"), (7, "big", "second row of an id"), (5000, "big", "A" * 200_000), (5001, "big", "")]


def test_equals_a_plain_recomputation(spark, scratch):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("hash", F.lit("clash")).repartition(5)
    write_manifest(docs, f"{scratch}/m", COLUMNS)
    # Every third text changes; those without a small letter stay as they are.
    altered = docs.withColumn("text", F.when(F.col("doc_id") % 3 == 0, F.upper("text")).otherwise(F.col("text")))
    changed = {r: (r[0], r[1], r[2] and r[2].upper()) for r in rows if r[0] is not None and r[0] % 3 == 0}
    order = ["id", "source", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    found = verify_manifest(altered, f"{scratch}/m", COLUMNS).select(order).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == expected(rows, changed)


@pytest.mark.parametrize("count", [0, 1, 16, 17])
def test_small_datasets(spark, scratch, count):
    rows = [(i, "one", "text") for i in range(count)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    write_manifest(docs, f"{scratch}/m", COLUMNS)
    found = verify_manifest(docs, f"{scratch}/m", COLUMNS).select("id", "source", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")
    assert {tuple(r) for r in found.collect()} == (expected(rows, {}) if rows else set())
