"""Ranked search against scoring every document."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import search

_TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return _TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(documents, queries, keep):
    counts = [Counter(_terms(t)) for _, t in documents]
    n, total = sum(bool(c) for c in counts), sum(c.total() for c in counts)
    holders = Counter(t for c in counts for t in c)
    asked = {}
    for i, t in queries:
        asked.setdefault(i, set()).update(_terms(t))
    out = []
    for i, terms in asked.items():
        scored = []
        for (d, _), c in zip(documents, counts):
            size = 10 + 90 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * size))
                        for t in terms if t in c)
            if score:
                scored.append((-score, d is None, d or 0, d))
        out += [(i, k + 1, d, -s) for k, (s, _, _, d) in enumerate(sorted(scored, key=lambda r: r[:3])[:keep])]
    return out


@pytest.mark.parametrize("entries", [1_000_000, 300])
def test_search_equals_scoring_every_document(spark, monkeypatch, entries):
    monkeypatch.setattr(search, "SHARD_ENTRIES", entries)
    random = np.random.default_rng(5)
    words = ["the", "Of", "naïve", "Grün", "x1"] + [f"w{k}" for k in range(120)]
    share = 1 / np.arange(1, len(words) + 1)

    def text(n):
        return "-".join(random.choice(words, n, p=share / share.sum()))

    documents = [(k, text(int(random.integers(1, 60)))) for k in range(300)]
    documents += [(1000 + k, documents[5][1]) for k in range(20)]
    documents += [(2000, None), (2001, ""), (2002, " ,. \x7f"), (None, documents[5][1]), (3, documents[5][1]), (2003, text(20_000))]
    queries = [(k, text(12)) for k in range(15)] + [(20, documents[5][1]), (20, "w3 W3"), (21, None), (22, "unheard"), (None, "w7 w9")]
    table = spark.createDataFrame(documents, "doc_id long, text string").withColumn("row", F.lit("x")).withColumn("term", F.lit(1))
    asked = spark.createDataFrame(queries, "item_id int, text string").withColumn("id", F.lit("x"))
    found = [tuple(r) for r in search.ranked_search(table.repartition(3), asked).collect()]
    want = _expected(documents, queries, 10)
    assert len(found) == len(want) > 100
    assert set(found) == set(want)
    assert search.ranked_search(table.where("false"), asked).count() == 0
    assert search.ranked_search(table, asked.where("false")).count() == 0
