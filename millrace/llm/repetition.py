"""Quality rules on repetition inside a text, found with suffix arrays.

A suffix array over word ids puts equal passages next to each other; the
longest common prefix of neighbours gives, for each position, the longest
passage from there that occurs again.  The union of these spans is the
repeated part of the text.  Texts are independent, so many are sorted in one
array whose size is bounded; only a longer text gets a larger array.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from millrace.llm.text import WordHashes, texts_as_bytes
from millrace.sources.inputs import load

SYMBOLS = b"#*$%&|<>"
_WORDS_AT_ONCE = 200_000
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")


@dataclass(frozen=True)
class RepetitionRules:
    """A text is kept if it has enough words and its repeats stay within both limits."""

    min_words: int = 10
    repeat_words: int = 5           # shorter repeats do not count
    max_repeated_percent: int = 20  # of the words
    max_longest_repeat: int = 50    # words in one passage that occurs again


def suffix_order(ids: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffix array of ``ids`` by prefix doubling, and the ranks after each step.

    ``levels[k]`` is equal at two positions if the next ``2**k`` ids agree.
    Each step sorts only positions that still share their rank.
    """
    n = len(ids)
    order = np.argsort(ids, kind="stable")
    step, levels = 1, []
    rank = np.empty(n, np.int64)
    first = np.flatnonzero(np.r_[True, ids[order][1:] != ids[order][:-1]])
    rank[order] = np.repeat(first, np.diff(np.r_[first, n]))
    sizes = np.repeat(np.diff(np.r_[first, n]), np.diff(np.r_[first, n]))
    active = order[sizes > 1]
    levels.append(rank.astype(np.int32))
    while len(active):
        after = active + step
        following = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        key = rank[active] * (n + 1) + following
        by = np.argsort(key, kind="stable")
        active, key = active[by], key[by]
        old = rank[active]
        at = np.arange(len(active))
        old_first = np.maximum.accumulate(np.where(np.r_[True, old[1:] != old[:-1]], at, 0))
        new = np.r_[True, key[1:] != key[:-1]]
        new_first = np.maximum.accumulate(np.where(new, at, 0))
        rank[active] = old + new_first - old_first
        active = active[~(new & np.r_[new[1:], True])]
        step *= 2
        levels.append(rank.astype(np.int32))
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    return order, levels


def longest_repeats(ids: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest run from there that also starts elsewhere."""
    n = len(ids)
    if n < 2:
        return np.zeros(n, np.int64)
    order, levels = suffix_order(ids)
    left, right = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n - 1, np.int64)
    for k in range(len(levels) - 1, -1, -1):
        inside = (left < n) & (right < n)
        same = np.zeros(n - 1, bool)
        same[inside] = levels[k][left[inside]] == levels[k][right[inside]]
        # Near the end of the array equal ranks stand for shorter runs, which no two positions share.
        common[same] += 1 << k
        left[same] += 1 << k
        right[same] += 1 << k
    out = np.zeros(n, np.int64)
    out[order[:-1]] = common
    out[order[1:]] = np.maximum(out[order[1:]], common)
    return out


def repeated_words(hashes: list[np.ndarray], shortest: int) -> list[tuple[int, int]]:
    """Per text: words covered by repeats of at least ``shortest`` words, and the longest repeat."""
    sizes = np.array([len(h) for h in hashes])
    if not sizes.sum():
        return [(0, 0)] * len(hashes)
    text = np.repeat(np.arange(len(hashes)), sizes)
    _, word = np.unique(np.concatenate(hashes), return_inverse=True)
    repeats = longest_repeats(text * (int(word.max()) + 1) + word)
    starts = np.flatnonzero(repeats >= shortest)
    edges = np.zeros(len(text) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + repeats[starts], -1)
    covered = np.bincount(text, np.cumsum(edges[:-1]) > 0, len(hashes)).astype(int)
    longest = np.zeros(len(hashes), np.int64)
    np.maximum.at(longest, text[starts], repeats[starts])
    return list(zip(covered.tolist(), longest.tolist()))


def _duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def measure(texts: list[bytes], repeat_words: int) -> np.ndarray:
    """One row of ``_MEASURES`` per text."""
    known = WordHashes()
    out = np.zeros((len(texts), len(_MEASURES)), np.int64)
    held: list[np.ndarray] = []
    first = waiting = 0
    for k, text in enumerate(texts):
        words = text.split()
        letters = b"".join(words)
        out[k, :4] = (len(words), len(letters.decode()), len(letters) - len(letters.translate(None, SYMBOLS)),
                      _duplicate_lines(text))
        held.append(known.of(words))
        waiting += len(words)
        if k == len(texts) - 1 or waiting >= _WORDS_AT_ONCE:
            out[first: k + 1, 4:] = repeated_words(held, repeat_words)
            first, waiting, held = k + 1, 0, []
    return out


def _judge(found: np.ndarray, rules: RepetitionRules) -> tuple[np.ndarray, np.ndarray]:
    words, repeated, longest = found[:, 0], found[:, 4], found[:, 5]
    failed = (words < rules.min_words) | (100 * repeated > rules.max_repeated_percent * words)
    return failed, ~failed & (longest <= rules.max_longest_repeat)


def repetition_report(docs: DataFrame, rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """Measures and verdict for every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``base_failed`` marks texts with too few words or too large a repeated
    part; ``kept`` also asks that no single repeat is too long.  Null and
    empty texts have no words and fail.  Repeated rows are judged alike, and
    an empty table gives no rows.
    """
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = measure(texts_as_bytes(batch.column(1)), rules.repeat_words)
            failed, kept = _judge(found, rules)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, found.T), pa.array(failed), pa.array(kept)],
                ["doc_id", *_MEASURES, "base_failed", "kept"])

    schema = f"doc_id long, {', '.join(f'{name} long' for name in _MEASURES)}, base_failed boolean, kept boolean"
    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(report, schema)


def drop_repetitive(docs: DataFrame, rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """The rows of ``docs`` whose text passes the rules, with all their columns."""
    at = docs.columns.index("text")

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, kept = _judge(measure(texts_as_bytes(batch.column(at)), rules.repeat_words), rules)
            yield batch.filter(pa.array(kept))

    return docs.mapInArrow(passing, T.StructType(docs.schema.fields))


def text_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the rules keep it."""
    return repetition_report(load(spark, tables_dir, "documents"))
