"""Mixing sources to target weights by drawing fixed-length blocks.

The words of a source, document after document, are cut into blocks of fixed
length.  An output shard draws how many of its slots each source fills; the
draws are multinomial, conditioned on the sources' totals, so every source
meets its target over all shards.  A source's slots are numbered through all
shards and mapped to its blocks by pseudorandom permutations, a new one each
time the source has been used up.  No block is thus taken a second time before
all others were taken once.  Blocks are then joined by source and index.

Every shard computes its own draws from the seed, so shards are independent
and reruns agree.  Only one row per source reaches the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.llm.numbering import bucket_count, running_total
from millrace.llm.text import WORD
from millrace.session import Scratch, materialise
from millrace.sources.inputs import load

BLOCK_WORDS = 256
SLOTS_PER_SHARD = 4_096
#: A source is repeated at most so many times.
MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
_WORD_BYTES = re.compile(WORD.encode())


def target_words(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, repeats: int = MAX_REPEATS) -> list[float]:
    """Words to take from each source; all targets sum to all sizes.

    Sources share by weight (``weights`` repeats over them).  A target above
    ``repeats`` times its source's size stops there and the excess is shared
    among the others by weight, until none is above.
    """
    weight = np.resize(np.array(weights, float), len(sizes))
    limit = repeats * np.array(sizes, float)
    target = np.zeros(len(sizes))
    free = np.ones(len(sizes), bool)
    while free.any():
        rest = sum(sizes) - target[~free].sum()
        target[free] = rest * weight[free] / weight[free].sum()
        above = free & (target > limit)
        if not above.any():
            break
        target[above] = limit[above]
        free &= ~above
    return target.tolist()


def _draw(random: np.random.Generator, wanted: np.ndarray, slots: int) -> np.ndarray:
    """How many of ``slots`` slots each source fills if all ``wanted`` ones are dealt at random."""
    out = np.zeros_like(wanted)
    left = int(wanted.sum())
    for k, good in enumerate(wanted.tolist()):
        bad = left - good
        if left < 1_000_000_000:
            out[k] = random.hypergeometric(good, bad, slots) if good else 0
        else:  # the normal limit, where the exact draw is out of numpy's range
            spread = (slots * good / left * bad / left * (left - slots) / (left - 1)) ** 0.5
            out[k] = np.clip(round(random.normal(slots * good / left, spread)), max(0, slots - bad), min(good, slots))
        slots -= int(out[k])
        left = bad
    return out


def shard_draw(shard: int, shards: int, wanted: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots of each source in ``shard``, and those in the shards before it.

    The range of shards is halved until one is left; both halves' draws follow
    from the seed and the range, so all shards agree without talking.
    """
    total = int(wanted.sum())
    before = np.zeros_like(wanted)
    low, high = 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        left = _draw(np.random.default_rng([seed, low, high]), wanted,
                     total * middle // shards - total * low // shards)
        if shard < middle:
            wanted, high = left, middle
        else:
            wanted, before, low = wanted - left, before + left, middle
    return wanted, before


def permuted(index: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(size)`` puts each ``index``.

    A Feistel network permutes the next power of four; values outside the
    range go through it again until they are inside.
    """
    half = np.uint64(max(1, -(-(size - 1).bit_length() // 2)))
    mask = np.uint64((1 << int(half)) - 1)
    keys = np.random.default_rng(seed).integers(0, 1 << 63, 4, np.uint64)
    out = index.astype(np.uint64)
    todo = np.ones(len(out), bool)
    while todo.any():
        left, right = out[todo] >> half, out[todo] & mask
        for key in keys:
            mixed = (right + key) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(29))) >> np.uint64(17) & mask)
        out[todo] = left << half | right
        todo = out >= size
    return out.astype(np.int64)


@dataclass(frozen=True)
class Source:
    """One source: its words, the words to take, its blocks and the slots it fills."""

    name: str | None
    words: int
    target: float
    blocks: int
    slots: int


def plan_sources(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> list[Source]:
    """Targets of every source in ``sizes`` (``source``, ``size``), by name, null last."""
    found = [(row["source"], int(row["words"])) for row in
             sizes.groupBy("source").agg(F.sum("size").alias("words")).collect()]
    found.sort(key=lambda x: (x[0] is None, x[0] or ""))
    out = []
    for (name, words), target in zip(found, target_words([words for _, words in found], weights)):
        blocks = -(-words // BLOCK_WORDS)
        out.append(Source(name, words, target, blocks, round(target / words * blocks) if words else 0))
    return out


def mixed_slots(spark: SparkSession, sources: list[Source], seed: int = 17) -> DataFrame:
    """The block in every slot of every output shard: ``shard``, ``slot``, ``source_no``, ``block``."""
    wanted = np.array([source.slots for source in sources], np.int64)
    shards = int(max(1, -(-wanted.sum() // SLOTS_PER_SHARD)))
    sizes = [source.blocks for source in sources]

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                counts, before = shard_draw(shard, shards, wanted, seed)
                source = np.repeat(np.arange(len(sizes)), counts)
                block = np.zeros(len(source), np.int64)
                for k in np.flatnonzero(counts).tolist():
                    turn, place = np.divmod(before[k] + np.arange(counts[k]), sizes[k])
                    mine = np.empty(len(turn), np.int64)
                    for t in np.unique(turn).tolist():
                        mine[turn == t] = permuted(place[turn == t], sizes[k], [seed, k, t])
                    block[source == k] = mine
                slot = np.random.default_rng([seed, shard]).permutation(len(source))
                yield pa.RecordBatch.from_pydict(
                    {"shard": np.full(len(source), shard), "slot": slot, "source_no": source, "block": block})

    return spark.range(shards).mapInArrow(fill, "shard long, slot long, source_no long, block long")


def _sized(docs: DataFrame) -> DataFrame:
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("row_id", F.col("doc_id").cast("long").alias("doc_id"), "source", words.alias("size"))


def _taken_parts(sized: DataFrame, sources: list[Source], seed: int) -> DataFrame:
    """Each row's parts in its source's blocks, and how often each part is taken.

    Parts have ``start`` and ``words`` within the row and ``times``; a row
    without words has one empty part.
    """
    spark = sized.sparkSession
    numbers = spark.createDataFrame(
        [(s.name, k, s.words, s.target) for k, s in enumerate(sources)],
        "name string, source_no long, source_size long, target double")
    buckets = bucket_count(sized.count())
    placed = running_total(
        sized.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets))),
        "source", "bucket", ["doc_id", "size", "row_id"], "size", "first")
    last = F.greatest(F.col("first"), F.col("first") + F.col("size") - 1)
    parts = (
        placed.join(F.broadcast(numbers), F.col("source").eqNullSafe(F.col("name")))  # one row per source
        .select("row_id", "doc_id", "size", "source_no", "source_size", "target", "first",
                F.explode(F.sequence(F.expr(f"first div {BLOCK_WORDS}"), F.floor(last / BLOCK_WORDS))).alias("block"))
        .withColumn("start", F.greatest(F.lit(0), F.col("block") * BLOCK_WORDS - F.col("first")))
        .withColumn("words", F.least("size", (F.col("block") + 1) * BLOCK_WORDS - F.col("first")) - F.col("start")))
    times = mixed_slots(spark, sources, seed).groupBy("source_no", "block").agg(F.count(F.lit(1)).alias("times"))
    return parts.join(times, ["source_no", "block"], "left").withColumn("times", F.coalesce("times", F.lit(0)))


def taken_runs(parts: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Unbroken runs (start, words) that together take each part (start, words, times) so often."""
    out = []
    parts = sorted(parts)
    for level in range(1, max((times for *_, times in parts), default=0) + 1):
        open_run = False
        for start, words, times in parts:
            if times < level or not words:
                open_run = False
            elif open_run:
                out[-1] = (out[-1][0], out[-1][1] + words)
            else:
                out.append((start, words))
                open_run = True
    return out


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 17) -> DataFrame:
    """The mix as rows with the columns of ``docs``: whole texts where all their blocks are taken.

    A text comes once for each time it is taken; where only some of its blocks
    are, each unbroken run of them is a row with that part of the text.  Rows
    without words have nothing to take and are left out.  A column ``n_chars``
    follows the text.
    """
    spark = docs.sparkSession
    names = [f"c{k}" for k in range(len(docs.columns))]
    with Scratch(spark) as scratch:
        held = scratch.write(docs.toDF(*names).withColumn("row_id", F.monotonically_increasing_id()), "documents")
        column = dict(zip(docs.columns, names))
        sized = scratch.write(_sized(held.select(
            "row_id", *[F.col(column[c]).alias(c) for c in ("doc_id", "source", "text")])), "sizes")
        taken = scratch.write(
            _taken_parts(sized, plan_sources(sized, weights), seed).where("times > 0 and words > 0")
            .groupBy("row_id", "size").agg(F.collect_list(F.struct("start", "words", "times")).alias("parts")), "taken")
        at = names.index(column["text"])

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, texts = [], []
                sizes, parts = batch.column(len(names)), batch.column(len(names) + 1)
                for k, (text, size, own) in enumerate(zip(batch.column(at), sizes.to_pylist(), parts.to_pylist())):
                    spans = None
                    for start, words in taken_runs([(p["start"], p["words"], p["times"]) for p in own]):
                        rows.append(k)
                        if words == size:
                            texts.append(text.as_py())
                            continue
                        whole = text.as_py().encode()
                        spans = spans or [m.span() for m in _WORD_BYTES.finditer(whole)]
                        texts.append(whole[spans[start][0]: spans[start + words - 1][1]].decode())
                out = batch.take(pa.array(rows, pa.int64())).columns[:len(names)]
                out[at] = pa.array(texts, batch.column(at).type)
                yield pa.RecordBatch.from_arrays(out, names)

        schema = T.StructType([T.StructField(n, f.dataType) for n, f in zip(names, docs.schema.fields)])
        mixed = held.join(taken, "row_id").select(*names, "size", "parts").mapInArrow(cut, schema)
        if "n_chars" in column:
            mixed = mixed.withColumn(column["n_chars"], F.length(column["text"]).cast(docs.schema["n_chars"].dataType))
        return materialise(mixed, "mixed").toDF(*docs.columns)


def mixed_words(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 17) -> DataFrame:
    """How many words the mix takes from each row of ``docs`` (``doc_id``, ``source``, ``text``).

    Returns ``doc_id``, ``size`` (its words; 0 for a null text), its source's
    ``source_size`` and ``target``, and ``taken`` with repeats counted.  Rows
    without a source form one of their own, rows repeated in ``docs`` count
    each, other columns are ignored, and an empty table gives no rows.
    """
    sized = materialise(_sized(docs.select("doc_id", "source", "text")
                               .withColumn("row_id", F.monotonically_increasing_id())), "sizes")
    parts = _taken_parts(sized, plan_sources(sized, weights), seed)
    return (parts.groupBy("row_id", "doc_id", "size", "source_size", "target")
            .agg(F.sum(F.col("words") * F.col("times")).alias("taken")).drop("row_id"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3 in turn takes from every document."""
    return mixed_words(load(spark, tables_dir, "documents"))
