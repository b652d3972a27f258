"""Each operator on whole small tables against a literal statement of its rule."""

import hashlib
import io
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from basketcast.llm import boilerplate, decontaminate, jobs, licenses, near_dedup, ngrams, packing, quality, repeats, tokenfiles
from basketcast.llm.encoder import Encoder

LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BLANKS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def words(text, pattern=LETTERS):
    return pattern.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def encoder():
    return Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2)


def expected_ids(text):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")


def test_near_duplicates_equal_all_pairs(texts):
    docs = [(r.doc_id, words(r.text, BLANKS)) for r in texts.collect()]
    sets = [frozenset(tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))) if w else frozenset() for _, w in docs]
    root = list(range(len(docs)))
    for _ in docs:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    least = {}
    for (doc_id, _), r in zip(docs, root):
        least[r] = min(x for x in (least.get(r), doc_id, 10**9) if x is not None)
    expected = Counter()
    for (doc_id, _), s, r in zip(docs, sets, root):
        component = least[r] if s else doc_id
        expected[doc_id, len(s), component, doc_id == component] += 1
    assert Counter(map(tuple, near_dedup.near_duplicates(texts, 3, 85).collect())) == expected


def test_families_of_texts_around_the_threshold_equal_all_pairs(spark, monkeypatch):
    # Copies with random edits, made up for this test: many link with each other but not with their original.
    monkeypatch.setattr(near_dedup, "BLOCK", 5)
    rng = np.random.default_rng(3)
    docs = []
    for family in range(4):
        branches = [[f"w{family}x{i}" for i in range(60)]]
        for _ in range(40):
            copy = list(branches[rng.integers(len(branches))])
            for at in rng.choice(60, rng.integers(1, 4), replace=False):
                copy[at] = f"new{rng.integers(10**6)}"
            branches.append(copy)
        docs += branches
    sets = [frozenset(zip(w, w[1:], w[2:])) for w in docs]
    root = np.arange(len(docs))
    linked = np.array([[100 * len(a & b) >= 85 * len(a | b) for b in sets] for a in sets])
    for _ in docs:
        root = np.where(linked, root, len(docs)).min(axis=1)
    assert len(set(root)) > 8 and np.bincount(root).max() > 5
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(docs)], "doc_id long, text string")
    found = near_dedup.near_duplicates(table, 3, 85).select("doc_id", "component_id").collect()
    assert dict(map(tuple, found)) == dict(enumerate(root.tolist()))


@pytest.fixture(params=[None, 9])
def batch_rows(request, spark):
    """Tables reach the workers in batches of this many rows."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, request.param or usual)
    yield request.param
    spark.conf.set(setting, usual)


@pytest.mark.parametrize("size", [100, 200])
def test_repeated_strings_equal_a_scan_for_every_start(texts, batch_rows, monkeypatch, size):
    if batch_rows:
        monkeypatch.setattr(repeats, "TRIGGER_PHRASES", 3)  # common triggers are taken in parts
    rows = [(r.doc_id, r.text) for r in texts.collect()]
    seen, expected = set(), Counter()
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for a in range(len(raw) - size + 1):
            if raw[a : a + size] in seen:
                gone[a : a + size] = True
            seen.add(raw[a : a + size])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        expected[doc_id, len(raw), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()] += 1
    found = repeats.repeated_strings(texts, size).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, len(r.removed), r.kept_sha256) for r in found) == expected


def test_repeated_strings_reject_sizes_they_cannot_hold(texts):
    for size in (23, 4120):
        with pytest.raises(ValueError, match="size must be"):
            repeats.repeated_strings(texts, size)


@pytest.mark.parametrize("automaton_bytes", [decontaminate.AUTOMATON_BYTES, 1000])
def test_leaks_cover_every_window(spark, texts, monkeypatch, automaton_bytes):
    monkeypatch.setattr(decontaminate, "AUTOMATON_BYTES", automaton_bytes)  # a larger benchmark takes turns
    rows = [(r.doc_id, r.text) for r in texts.collect()]
    items = [(1, rows[7][1]), (2, rows[8][1]), (2, "a"), (10, rows[8][1]), (3, ""), (4, None), (None, rows[9][1])]
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i : i + 10])].add(item)
    expected = Counter()
    for doc_id, text in rows:
        w, hit, ids = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if found := windows.get(tuple(w[i : i + size])):
                    hit |= set(range(i, i + size))
                    ids |= found
        expected[doc_id, len(w), len(hit), tuple(sorted(str(x) for x in ids if x is not None))] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_leaks(texts, benchmark).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in found) == expected
    text = {r.doc_id: r.text for r in texts.collect() if r.doc_id == 21}[21]
    span = next(r for r in found if r.doc_id == 21).spans[0]
    assert words(text.encode()[span.first_byte : span.end_byte].decode()) == words(text)


def test_license_notices_and_expressions(spark):
    # Notices made up for this test.
    rows = [
        (1, "Under the MIT License, MIT-license."),
        (2, "x\n# SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND Apache-2.0 WITH LLVM-exception\nCC BY"),
        (3, "SPDX-License-Identifier: MIT OR"),
        (4, None),
    ]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [tuple(r)[1:] for r in sorted(found)] == [
        (6, 2, 2, 4, "mit", "mit", 1.0),
        (19, 1, 17, 17, "cc-by", "apache,cc-by,gpl,mit", 0.8),
        (5, 0, None, None, "", "", 0.0),
        (0, 0, None, None, "", "", 0.0),
    ]
    assert licenses.postfix("a OR b AND (c WITH d)") == ["a", "b", "c", "d", "with", "and", "or"]
    assert licenses.postfix("(a OR b") is None


def test_token_files_round_trip(spark, texts, encoder, scratch):
    tokenfiles.write_token_files(texts, f"{scratch}/files", encoder)
    rows = sorted(((r.doc_id, r.text) for r in texts.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    expected, start = [], 0
    for doc_id, text in rows:
        ids = expected_ids(text)
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in tokenfiles.read_token_files(spark, f"{scratch}/files").orderBy("start").collect()] == expected


def test_a_damaged_token_file_is_noticed():
    import zstandard

    raw = np.arange(5, dtype="<u4").tobytes()
    frame = zstandard.ZstdCompressor().compress(raw)
    whole = tokenfiles.pack_file([frame, frame], [(7, len(frame), 5, zlib.crc32(raw)), (8, len(frame), 5, 1)], 0)
    file = tokenfiles.TokenFile(io.BytesIO(whole))
    assert file.ids(0).tolist() == [0, 1, 2, 3, 4]
    with pytest.raises(ValueError, match="document 8"):
        file.ids(1)
    with pytest.raises(ValueError, match="seek table"):
        tokenfiles.TokenFile(io.BytesIO(whole[:-30] + b"x" + whole[-29:]))


def test_packing_places_every_id_once_without_padding(texts, encoder):
    pieces = packing.pack_documents(texts, encoder, capacity=64).toPandas()
    total = sum(len(expected_ids(r.text)) for r in texts.collect())
    assert pieces["length"].sum() == total
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        length = int(sequence["length"].sum())
        assert length == 64 or length.bit_count() == 1
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
    long = max((r for r in texts.collect() if r.text), key=lambda r: len(r.text))
    own = pieces[pieces["doc_id"] == long.doc_id].sort_values("start")
    assert b"".join(own["ids"]) == expected_ids(long.text).tobytes()


def test_packer_keeps_few_sequences_open():
    packer, rng = packing.Packer(100, max_open=5), random.Random(1)
    done = [s for i in range(500) for s in packer.add(i, np.arange(rng.randrange(1, 260)))]
    assert packer.n_open <= 5
    done += packer.close()
    assert all(packing._length(s) == 100 or packing._length(s).bit_count() == 1 for s in done)


def test_site_lines(texts, spark):
    # Pages made up for this test.
    pages = [(i, f"Menu\npage {i}\nfooter" if i else "Menu\nfooter", "a", 5) for i in range(20)] + [(99, "Menu", None, 5), (98, None, "a", 5)]
    docs = spark.createDataFrame(pages, "doc_id long, text string, source string, dropped_lines int")
    found = {r.doc_id: (r.text, r.dropped_lines) for r in boilerplate.drop_site_lines(docs).collect()}
    assert found == {i: (f"page {i}", 2) for i in range(1, 20)} | {0: ("", 2), 99: ("Menu", 0), 98: (None, 0)}
    assert boilerplate.drop_site_lines(texts).count() == texts.count()


def test_lines_on_a_twelfth_of_a_site_go(spark, scratch):
    # Pages made up for this test: a notice on 8 % of them, an ordinary sentence on 4 %.
    pages = [(i, f"page {i}" + "\nAll rights reserved." * (i % 25 < 2) + "\nYes." * (i % 25 == 5), "a", 0, "en") for i in range(500)]
    docs = spark.createDataFrame(pages, "doc_id long, text string, source string, n_chars long, lang string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    expected = {i: f"page {i}" + "\nYes." * (i % 25 == 5) for i in range(500)}
    for cleaned in (boilerplate.drop_site_lines(docs), jobs.documents_without_site_lines(spark, scratch)):
        assert {r.doc_id: r.text for r in cleaned.collect()} == expected
    expected[0] += "\nAll rights reserved."  # the corpus keeps each line once
    assert {r.doc_id: r.text for r in corpus_pipeline.drop_boilerplate(spark, docs, scratch).collect()} == expected


def test_lines_of_small_sites_go(spark):
    # Pages made up for this test: sites of 2 to 60 pages, with a notice on all pages or on every tenth.
    pages = [(n * 100 + i, f"page {i}" + "\nnotice" * (n < 60 or i % 10 == 0), f"site{n}") for n in (2, 3, 9, 60) for i in range(n)]
    docs = spark.createDataFrame(pages, "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in boilerplate.drop_site_lines(docs).collect()}
    assert found == {i: text if site == "site2" else text.removesuffix("\nnotice") for i, text, site in pages}


def test_menus_of_mostly_menu_pages_go(spark):
    # Pages made up for this test: a menu of six lines above one line of content.
    menu = "".join(f"entry {k}\n" for k in range(6))
    docs = spark.createDataFrame([(i, f"{menu}content {i}", "a") for i in range(200)], "doc_id long, text string, source string")
    assert {(r.text, r.dropped_lines) for r in boilerplate.drop_site_lines(docs).collect()} == {(f"content {i}", 6) for i in range(200)}


def test_site_lines_equal_a_plain_count(spark):
    # Pages made up for this test, some with repeated, empty and final lines.
    rng = random.Random(8)
    pages = [(i, "\n".join(str(int(rng.random() ** 3 * 60)) * rng.randrange(2) for _ in range(rng.randrange(9))), rng.choice("ab")) for i in range(300)]
    expected, expected_once = {}, {}
    for i, text, site in pages:
        has = lambda line: [j for j, t, s in pages if s == site and line in t.split("\n")]
        total = sum(s == site for _, _, s in pages)
        bad = {line: min(has(line)) for line in set(text.split("\n")) - {""} if len(has(line)) >= 3 and len(has(line)) > 0.1 * total}
        expected[i] = sorted(line for line in text.split("\n") if line and line not in bad)
        expected_once[i] = sorted(line for line in text.split("\n") if line and (bad.get(line, i) == i or expected[i] == []))
    docs = spark.createDataFrame(pages, "doc_id long, text string, source string").repartition(7)
    for keep_first, lines in ((None, expected), ("doc_id", expected_once)):
        found = boilerplate.drop_site_lines(docs, max_ratio=0.1, keep_first=keep_first).collect()
        assert {r.doc_id: sorted(filter(None, r.text.split("\n"))) for r in found} == lines


def test_one_copy_keeps_its_text(spark):
    # Pages made up for this test: 1,000 copies of a text with one line changed in each, and 200 other pages.
    copies = [[f"line {k} of the copied text" if k != i % 12 else f"change {i} in the copied text" for k in range(12)] for i in range(1000)]
    others = [[f"line {k} of the text on page {i}" for k in range(5)] for i in range(1000, 1200)]
    rows = [(i, "\n".join(["Menu", *text]), "a") for i, text in enumerate(copies + others)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in boilerplate.drop_site_lines(docs, keep_first="doc_id").collect()}
    assert found[0] == rows[0][1]
    assert all(found[i] == rows[i][1].removeprefix("Menu\n") for i in range(1000, 1200))


def expected_log_scores(rows) -> list[tuple]:
    """Stupid backoff over up to three words, from the counts outside each text."""
    grams = [[tuple(w[i : i + n]) for n in (1, 2, 3) for i in range(len(w) - n + 1)] for w in (words(text) for _, text in rows)]
    everywhere = Counter(g for own in grams for g in own)
    n_words = sum(len(words(text)) for _, text in rows)
    out = []
    for (doc_id, text), own in zip(rows, map(Counter, grams)):
        w, total = words(text), 0.0
        outside = lambda gram: everywhere[tuple(gram)] - own[tuple(gram)]
        for i in range(len(w)):
            score = np.log((outside(w[i : i + 1]) + 1) / (n_words + 1))
            for n in range(2, min(i + 1, 3) + 1):
                run = w[i - n + 1 : i + 1]
                seen = outside(run) and outside(run[:-1])
                score = min(np.log(outside(run) / outside(run[:-1])), 0) if seen else score + np.log(0.4)
            total += score
        out.append((doc_id is not None, doc_id or 0, len(w), round(total, 5)))
    return sorted(out)


def test_language_scores_equal_a_plain_count(texts):
    found = ngrams.language_scores(texts).collect()
    rows = [(r.doc_id, r.text) for r in texts.collect()]
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.n_words, round(r.log_score, 5)) for r in found) == expected_log_scores(rows)


def test_language_scores_prefer_known_word_pairs(spark, texts):
    rows = [(1, "red fox runs"), (2, "red fox sleeps"), (3, "fox red unseen"), (4, ""), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r for r in ngrams.language_scores(docs).collect()}
    assert found[1].mean_log_score > found[3].mean_log_score
    assert found[4].mean_log_score is None and found[5].n_words == 0
    scores = ngrams.language_scores(texts, order=3).collect()
    assert Counter((r.doc_id, r.n_words) for r in scores) == Counter((r.doc_id, len(words(r.text))) for r in texts.collect())


def test_language_scores_tell_fluent_text_from_known_pairs(spark, scratch):
    # Texts made up for this test: every pair of neighbouring words in 3 is as common as those in 1.
    rows = [(1, "a b c"), (2, "a b c"), (3, "a b d"), (4, "e b d"), (5, "e b d"), (6, "e b c")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r.mean_log_score for r in jobs.language_model_scores(spark, scratch).collect()}
    assert found[1] == found[2] == found[4] == found[5] > found[3] == found[6]
    # By hand, for 1: a is in 2 of 18 + 1 counts outside it with one added, "a b" follows both, "a b c" one of them.
    assert found[1] == pytest.approx(np.log([3 / 19, 1, 1 / 2]).mean())
    # For 3, "a b d" is nowhere else: "b d" follows 2 of 5 at the cost of one step back.
    assert found[3] == pytest.approx(np.log([3 / 19, 1, 0.4 * 2 / 5]).mean())


def test_quality_on_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").where("quality IS NOT NULL")
    model, prior = quality.train_on_tables(docs.where("doc_id % 3 != 1"), labels.where("quality = 1 AND doc_id % 3 != 1"))
    assert 0.7 < prior < 0.98
    held_out = quality.score_quality(docs.where("doc_id % 3 = 1"), model).join(labels, "doc_id").toPandas()
    right = (held_out["score"] >= 0.5) == (held_out["quality"] == 1)
    assert right[held_out["quality"] == 1].mean() > 0.95 and right[held_out["quality"] == 0].mean() > 0.9


def test_too_few_texts_to_learn_quality_from(texts, no_texts):
    for docs, trusted in ((no_texts, no_texts), (texts, no_texts), (texts, texts.where("doc_id = 3"))):
        model, _ = quality.train_on_tables(docs, trusted)
        assert {r.score for r in quality.score_quality(texts, model).collect()} == {0.5}


def test_empty_tables(spark, no_texts, encoder, scratch):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    results = [
        near_dedup.near_duplicates(no_texts),
        repeats.repeated_strings(no_texts),
        decontaminate.find_leaks(no_texts, benchmark),
        licenses.scan_licenses(no_texts),
        packing.pack_documents(no_texts, encoder),
        boilerplate.drop_site_lines(no_texts),
        ngrams.language_scores(no_texts),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    tokenfiles.write_token_files(no_texts, f"{scratch}/none", encoder)
    assert tokenfiles.read_token_files(spark, f"{scratch}/none").count() == 0
