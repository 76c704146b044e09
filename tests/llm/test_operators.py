"""The training-data operators on small invented tables, against brute force."""

import math
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import (
    edits,
    language_model,
    licences,
    mixing,
    near_copies,
    packing,
    placement,
    quality,
    repetition,
    vectors,
)
from millrace.llm.graph import connected_components
from millrace.llm.tokens import TextEncoder, default_tokenizer

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
_RANDOM = np.random.default_rng(1)
_WORDS = ["stone", "river", "lamp", "Over", "under", "seven", "naïve", "grün", "don't", "x1"] + [f"w{k}" for k in range(300)]


def _text(n):
    return " ".join(_RANDOM.choice(_WORDS, n))


@cache
def _rows():
    """Invented texts: plain, copied, edited, null, empty, blank, repeated rows and ids, one very long."""
    base = [_text(80) for _ in range(25)]
    rows = [(k, t) for k, t in enumerate(base)]
    rows += [(100 + k, base[3]) for k in range(30)]
    rows += [(200 + k, base[k].replace(" ", "\n", 2).upper()) for k in range(5)]
    rows += [(300 + k, base[k] + " tail") for k in range(5)]
    rows += [(400, None), (401, ""), (402, " \t\n "), (403, "one two"), (404, "one two"), (405, "  a   b \n"), (None, base[7]),
             (0, base[0]), (0, _text(30)), (500, _text(12_000))]
    return [(i, t, "en", None if i and i % 7 == 0 else f"s{(i or 0) % 3}", len(t or "")) for i, t in rows]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns that an operator might use itself must not disturb it.
    return spark.createDataFrame(_rows(), DOCS).withColumn("score", F.lit("x")).withColumn("row_id", F.lit(7)).repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def _words(text):
    return (text or "").encode().lower().split()


def test_pieces_rebuild_every_text(docs, nothing):
    rows = packing.pack(docs).collect()
    tokenizer = TextEncoder(default_tokenizer())
    want = Counter((i, tokenizer.direct(t or "") + bytes(4)) for i, t, *_ in _rows())
    by_text = {}
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    for r in rows:
        assert r["length"] & (r["length"] - 1) == 0 and r["length"] <= 1024 and r["offset"] == 0
        assert r["ids_crc32"] == zlib.crc32(r["ids"]) and len(r["ids"]) == 4 * r["length"]
        by_text.setdefault((r["doc_id"], r["doc_tokens"], r["start"]), []).append(bytes(r["ids"]))
    assert sum(r["length"] for r in rows) == sum(len(ids) // 4 * n for (_, ids), n in want.items())
    for (i, ids), n in want.items():
        found = b"".join(v[0] for k, v in sorted(by_text.items(), key=lambda x: x[0][2])
                         if k[:2] == (i, len(ids) // 4))
        assert found == ids
    assert packing.pack(nothing).count() == 0


def test_words_encode_like_whole_texts():
    # Invented words: contractions, other scripts, joined emoji, control characters, the name of a special token.
    words = ["don't", "naïve", "日本語", "x1y22", "👩‍💻!", "a\u00a0b", "\x1cend", "<|endoftext|>", "a<|endoftext|>b", "...", "'re"]
    for plain in (False, True):
        encoder = TextEncoder(default_tokenizer(), plain=plain)
        for word in [*words, *_WORDS]:
            assert encoder[word] == encoder.direct(" " + word)
        assert encoder.encode(" ".join(words)) == encoder.direct(" ".join(words))


def test_repetition_measures(spark, docs, nothing):
    loop = " ".join(["again and again we say this"] * 20)
    texts = [*_rows(), (900, loop, "en", "s", 0), (901, _text(100) + "\nsame line\nsame line", "en", "s", 0)]
    got = {}
    for r in repetition.repetition_report(spark.createDataFrame(texts, DOCS)).collect():
        got.setdefault(r["doc_id"], []).append(r)
    for i, text, *_ in texts:
        words = (text or "").encode().split()
        runs = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        covered = {k + j for k in range(len(words) - 4) if runs[tuple(words[k:k + 5])] > 1 for j in range(5)}
        assert (len(words), len(covered)) in {(r["n_words"], r["n_repeat_words"]) for r in got[i]}
    assert not got[900][0]["kept"] and got[901][0]["kept"] and got[901][0]["n_dup_lines"] == 1
    assert not got[400][0]["kept"] and got[500][0]["kept"]
    left = repetition.drop_repetitive(docs)
    assert left.columns == docs.columns and 0 < left.count() < docs.count()
    assert repetition.repetition_report(nothing).count() == 0


def test_passage_pasted_twice_into_a_long_text(spark):
    passage = _text(100)
    texts = [(1, " ".join([_text(900), passage, _text(900), passage])), (2, _text(2_000))]
    got = repetition.repetition_report(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["base_failed"], r["kept"]) for r in got} == {1: (False, False), 2: (False, True)}


def test_classifier_tells_held_out_junk_apart(spark, nothing):
    # Invented junk: symbols glued to words.
    rows = [(k, _text(60) if k % 3 else " ".join(w + "%%%" for w in _text(60).split())) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(400)] + [(5, 0), (None, 1)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    got = {r["doc_id"]: r["score"] for r in quality.quality_scores(docs, model).collect()}
    assert np.mean([(got[k] >= 0.5) == (k % 3 > 0) for k in range(400, 600)]) > 0.95
    odd = quality.quality_scores(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model).collect()
    assert odd[0]["score"] == odd[1]["score"] and 0 <= odd[0]["score"] <= 1
    assert quality.quality_scores(nothing, quality.train(nothing, labels)).count() == 0


def _groups(rows, percent):
    sets = []
    for _, text, *_ in rows:
        w = _words(text)
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= percent * max(1, len(sets[a] | sets[b])):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    return sets, group


def test_near_copies_by_brute_force(docs, nothing, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", 300)  # so that groups span several blocks
    rows = _rows()
    sets, group = _groups(rows, 85)
    least = {g: min(r[0] for r, h in zip(rows, group) if h == g and r[0] is not None) for g in group}
    want = Counter((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group))
    got = near_copies.near_copy_groups(docs, 85).collect()
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == want
    left = near_copies.drop_near_copies(docs, 85)
    assert left.columns == docs.columns and left.count() == len(set(group))
    assert near_copies.near_copy_groups(nothing).count() == 0 and near_copies.drop_near_copies(nothing).count() == 0


def test_mix_meets_targets(spark, docs, nothing):
    assert mixing.target_words([100, 100, 100]) == pytest.approx([50, 100, 150])
    assert mixing.target_words([10, 10, 1000]) == pytest.approx([30, 30, 960])
    rows = [(k, _text(200), "en", f"s{k % 3}", 0) for k in range(900)]
    table = spark.createDataFrame(rows, DOCS)
    got = mixing.mixed_words(table).toPandas()
    assert (got.taken <= 3 * got["size"]).all() and len(got) == 900
    by_source = got.assign(source=got.doc_id % 3).groupby("source").agg(taken=("taken", "sum"), target=("target", "first"))
    assert np.allclose(by_source.taken, by_source.target, rtol=0.02)
    again = mixing.mixed_words(table.repartition(7)).toPandas()
    assert sorted(map(tuple, got.values)) == sorted(map(tuple, again.values))
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r["doc_id"]] += len(_words(r["text"]))
    taken = Counter()
    for r in mixing.mixed_words(docs).collect():
        taken[r["doc_id"]] += r["taken"]
    assert +words == +taken
    assert mixing.mixed_words(nothing).count() == 0 and mixing.mix_documents(nothing).count() == 0


def test_permutation_hits_every_index_once():
    for size in (1, 2, 5, 64, 1000):
        assert sorted(mixing.permuted(np.arange(size), size, [1, 2]).tolist()) == list(range(size))


def test_shards_are_even_and_keep_copies_together(docs, nothing):
    got = placement.place_documents(docs, 4).toPandas()
    counts = got.groupby("shard").size()
    assert len(got) == len(_rows()) and counts.max() - counts.min() <= 1
    for _, part in got.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))
    small = got.groupby("text_crc32").filter(lambda g: len(g) < 10)
    assert (small.groupby("text_crc32").shard.nunique() == 1).mean() > 0.9
    assert placement.place_documents(nothing).count() == 0


@pytest.mark.parametrize("common", [0, 400])
def test_small_groups_of_copies_stay_whole(spark, common):
    # Invented texts: each occurs two or three times; one may hold a third of all rows.
    texts = [f"text {k}" for k in range(320) for _ in range(2 + k % 2)] + ["common"] * common
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = placement.place_documents(table, 8).toPandas()
    counts = got.groupby("shard").size()
    assert len(got) == len(texts) and counts.max() - counts.min() <= 1
    for _, part in got.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))
    small = got.groupby("text_crc32").filter(lambda g: len(g) < 10)
    assert (small.groupby("text_crc32").shard.nunique() > 1).sum() < 8


@pytest.mark.parametrize("block", [40, 8_192])
def test_vector_links_by_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", block)
    random = np.random.default_rng(3)
    centres = random.normal(size=(12, 16))
    x = [(c + random.normal(size=16) * s).tolist() for c in centres for s in (0, 0, 0.1, 0.2, 0.3, 0.35) for _ in range(3)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None], [float("inf")] * 16]
    rows = list(enumerate(x + odd + [[1e-200] + [0.0] * 15, [1e200] + [0.0] * 15]))
    unit = np.array([np.array(v) / np.linalg.norm(v) for v in x] + [[0] * 16] * len(odd) + [[1] + [0] * 15] * 2)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    group = np.arange(len(rows))
    for _ in rows:
        group = np.array([min([group[k], *group[near[k]]]) for k in range(len(rows))])
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(tuple(r) for r in vectors.similar_vectors(table).collect())
    assert got == [(k, int(near[k].sum()), int(group[k]), bool(group[k] == k)) for k in range(len(rows))]
    assert vectors.similar_vectors(table.where("false")).count() == 0


def test_text_scores(docs, nothing):
    held_out = F.col("doc_id") % 5 == 2
    got = language_model.score_texts(docs, held_out).collect()
    rows = _rows()
    counts = Counter(w for i, t, *_ in rows if i is None or i % 5 != 2 for w in [*_words(t), None])
    total, distinct = sum(counts.values()), len(counts)
    want = sorted((len(_words(t)) + 1, sum(w in counts for w in [*_words(t), None]),
                   round(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in [*_words(t), None]), 6))
                  for _, t, *_ in rows)
    assert sorted((r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in got) == want
    assert all(r["score"] < 0 and r["train_tokens"] == total for r in got)
    assert language_model.score_texts(nothing, held_out).count() == 0


def test_text_scores_learn_from_all_texts(spark, monkeypatch):
    # Invented texts in which each word fixes the next one.
    rows = [(k, " ".join(_WORDS[(k + j) % 8] for j in range(60))) for k in range(4_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    monkeypatch.setattr(language_model, "FIRST_TEXTS", 40)

    def mean_score():
        return language_model.score_texts(table, F.col("doc_id") % 5 == 2).where("held_out").agg(F.avg("score")).first()[0]

    whole = mean_score()
    monkeypatch.setattr(language_model, "ROUND_RATES", ())
    assert whole > mean_score() + 5


def test_edited_counts_match_full_encoding(spark, nothing):
    random = np.random.default_rng(4)
    encoder = TextEncoder(default_tokenizer(), plain=True)
    inserts = ["", " ", "x", "\n\n", "  two  spaces", " new words here", "'re", _text(400)]
    steps, want = [], {}
    rows = [(i, t) for i, t, *_ in _rows() if i not in (None, 0, 500)]
    for i, text in rows:
        text = text or ""
        for step in range(12):
            start, length = int(random.integers(len(text) + 3)), int(random.integers(40))
            new = inserts[random.integers(len(inserts))]
            steps.append((i, step, start, length, new or None))
            text = text[:start] + new + text[start + length:]
        want[i] = (len(encoder.direct(text)) // 4, len(text))
    table = spark.createDataFrame(steps + [(None, 1, 0, 1, "x"), (1, 99, None, 1, "x")],
                                  "doc_id long, step int, start int, length int, replacement string")
    got = edits.counts_after_edits(spark.createDataFrame(rows, "doc_id long, text string"), table).collect()
    assert {r["doc_id"]: (r["tokens_after"], r["chars_after"]) for r in got} == want
    assert edits.counts_after_edits(nothing, table).count() == 0


def test_licence_families(spark, nothing):
    texts = [(k, _text(30) + "\n" + notice + ".\n" + _text(20), family)
             for k, (family, notice) in enumerate((f, n) for f, ns in licences.NOTICES.items() for n in ns)]
    plain = [(100 + k, _text(60), None) for k in range(40)] + [(200, None, None), (201, "", None),
                                                             (202, "All rights reserved to the general public.", None)]
    table = spark.createDataFrame([(i, t) for i, t, _ in texts + plain], "doc_id long, text string")
    got = {r["doc_id"]: r["licences"] for r in licences.licence_scan(table).collect()}
    assert got == {i: [f] if f else [] for i, _, f in texts + plain}
    assert licences.licence_scan(nothing).count() == 0


def test_licences_in_odd_notices(spark):
    # Made-up notices: two in a line, wrapped, in a comment, denied, of no known family, at the end of a very long text.
    gpl = "licensed under the GNU General Public License, version 3"
    cases = [
        ("under the Apache License, Version 2.0 or the MIT License.", ["Apache-2.0", "MIT"]),
        (f"Released under the MIT License or {gpl}.", ["MIT", "GPL"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy was not "
         "distributed with this\nfile, ask for one.", ["MPL-2.0"]),
        ("/*\n * Licensed under the Apache License,\n * Version 2.0 (the License); you may not use this file\n */", ["Apache-2.0"]),
        ("under the terms of the GNU Affero General Public License as published by the\nFree Software Foundation", ["AGPL"]),
        (f"This work is not {gpl}.", []),
        ("This is not under the Apache License, Version 2.0 but released under the MIT License.", ["MIT"]),
        ("Released under the terms of the Artistic License 2.0.", []),
        (f"{_text(20_000)}\n{gpl}", ["GPL"])]
    table = spark.createDataFrame(
        [(k, f"{_text(30)}\n\n{notice}\n\n{_text(20)}", "x") for k, (notice, _) in enumerate(cases)]
        + [(100 + k, _text(60), None) for k in range(40)], "doc_id long, text string, licences string")
    got = {r["doc_id"]: r for r in licences.licence_scan(table).collect()}
    assert [got[k]["licences"] for k in range(len(cases))] == [families for _, families in cases]
    assert [k for k, row in got.items() if row["unconfirmed"]] == [5, 7]
    assert not any(row["licences"] for k, row in got.items() if k >= 100)


def test_windows_hold_every_notice_as_a_whole():
    sizes = np.array([1, 31, 32, 33, 64, 65, 96, 97, 1_000])
    start, end, paragraph = licences._bounds(sizes)
    last = np.cumsum(sizes)
    for k, size in enumerate(sizes.tolist()):
        own = [(int(a), int(b)) for a, b, p in zip(start - last[k] + size, end - last[k] + size, paragraph) if p == k]
        for at in range(max(1, size - licences.STEP + 1)):
            assert any(a <= at and min(size, at + licences.STEP) <= b <= size for a, b in own)


def test_components_of_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(200)]
    star = [(1000, 1000 + k) for k in range(1, 50)]
    edges = spark.createDataFrame([*chain, *star, (5, 5), (7, 7_000), (8, 7)], "a long, b long")
    found = connected_components(edges).toPandas()
    assert sorted(found.groupby("component").size()) == [50, 202]
