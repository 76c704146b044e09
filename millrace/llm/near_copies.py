"""Near-duplicate documents by MinHash with tensored banding.

Two documents are linked if their sets of five-word shingles have a Jaccard
similarity of at least a threshold; linked documents form groups.

1. Each distinct shingle set gets two small collections of half keys, each of a
   few MinHash values.  A table key is one half key of either collection, so
   ``m + m`` half keys give ``m * m`` tables: about the square root of the hash
   values that independent tables need.
2. Sets that share a table key are joined to the first of them.  This leaves
   clusters that hold every candidate pair, without listing the pairs.
3. Within a cluster the full sets are compared, in blocks of bounded size, and
   only links that join something new are written.

Copies of one set are handled once, so a text repeated by a third of the rows
costs no more than one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.graph import connected_components
from millrace.llm.text import WORD, WordHashes, grouped, lower_words, shingle_hashes, texts_as_bytes
from millrace.session import Scratch, materialise
from millrace.sources.inputs import load

#: Half keys in a collection, and MinHash values in a half key.  A pair at similarity 0.85 shares
#: a table key with probability 0.9997, one at 0.8 with 0.996.
HALF_KEYS = 12
HASHES_PER_HALF = 4
#: Shingles and sets, at most about, in a block of sets that are compared at once.
BLOCK_SHINGLES = 100_000
BLOCK_SETS = 2_000
#: Bits for each row that the filter has to find, and its smallest and largest size in bits.  Beyond 67 million
#: rows it lets more others pass, which the join drops.
BITS_PER_ROW = 16
FILTER_BITS = (1 << 20, 1 << 30)


class SetKeys:
    """Shingle sets of texts, their identity and their half keys."""

    def __init__(self, half_keys: int = HALF_KEYS, hashes: int = HASHES_PER_HALF, seed: int = 11):
        random = np.random.default_rng(seed)
        count = 2 * half_keys * hashes
        self._shape = (2 * half_keys, hashes)
        self._times = random.integers(0, 1 << 63, count, np.uint64) * np.uint64(2) + np.uint64(1)
        self._plus = random.integers(0, 1 << 63, count, np.uint64)
        self._known = WordHashes()

    def shingles(self, text: bytes) -> np.ndarray:
        """Sorted hashes of the distinct shingles."""
        return np.unique(shingle_hashes(self._known.of(lower_words(text))))

    def half_keys(self, shingles: np.ndarray) -> np.ndarray:
        least = np.full(len(self._times), np.iinfo(np.uint64).max)
        for start in range(0, len(shingles), 2_048):
            some = shingles[start: start + 2_048, None]
            least = np.minimum(least, (some * self._times + self._plus).min(0))
        return np.array([xxhash.xxh64_intdigest(key.tobytes()) - (1 << 63) for key in least.reshape(self._shape)])


def identity(shingles: np.ndarray) -> int:
    return xxhash.xxh64_intdigest(shingles.tobytes()) - (1 << 63)


def _row_hash() -> F.Column:
    return F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row_hash")


def _fingerprints(docs: DataFrame) -> DataFrame:
    """Each row with its hash, set size, set identity and half keys (null without words)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = SetKeys()
        for batch in batches:
            sizes, sets, halves = [], [], []
            for text in texts_as_bytes(batch.column(2)):
                found = keys.shingles(text)
                sizes.append(len(found))
                sets.append(identity(found) if len(found) else None)
                halves.append(keys.half_keys(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()),
                 pa.array(halves, pa.list_(pa.int64()))],
                ["doc_id", "row_hash", "n_shingles", "set_id", "halves"])

    return (docs.select(F.col("doc_id").cast("long"), _row_hash(), "text")
            .mapInArrow(run, "doc_id long, row_hash long, n_shingles long, set_id long, halves array<long>"))


def _clusters(sets: DataFrame, scratch: Scratch) -> DataFrame:
    """``set_id`` and ``cluster`` of every set that shares a table key with another set.

    A set can share a table key only if it shares a half key of either
    collection, so sets that do not are dropped before the keys are formed.
    """
    half = scratch.write(sets.select("set_id", F.posexplode("halves").alias("slot", "half")), "halves")
    shared = half.groupBy("slot", "half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    left = F.col("slot") < HALF_KEYS
    value = F.xxhash64("slot", "half")
    able = (half.join(shared, ["slot", "half"]).groupBy("set_id")
            .agg(F.collect_list(F.when(left, value)).alias("lefts"),
                 F.collect_list(F.when(~left, value)).alias("rights")))
    keys = scratch.write(
        able.select("set_id", F.explode("lefts").alias("left"), "rights")
        .select("set_id", F.expr("explode(transform(rights, r -> xxhash64(left, r)))").alias("key")), "keys")
    first = keys.groupBy("key").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last")).where("first < last")
    links = keys.join(first, "key").select(F.col("set_id").alias("a"), F.col("first").alias("b"))
    return connected_components(links).select(F.col("node").alias("set_id"), F.col("component").alias("cluster"))


def _compare(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions that join all sets linked within ``sets``, directly or through others."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    shingles, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes)
    use = times[column] > 1
    owner, column = owner[use], column[use]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    _, column = np.unique(column, return_inverse=True)
    common = np.zeros((n, n), np.float32)
    width = max(64, 8_000_000 // n)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, (start, start + width))
        part = np.zeros((n, min(width, int(column[-1]) + 1 - start)), np.float32)
        part[owner[low:high], column[low:high] - start] = 1
        common += part @ part.T
    # Counts are exact in single precision, their hundredfold need not be.
    common = common.astype(np.float64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    # Breadth-first search from each unseen set; every set joins its search's first one.
    unseen = np.ones(n, bool)
    first = np.arange(n)
    for k in range(n):
        if unseen[k]:
            unseen[k] = False
            front = np.array([k])
            while len(front):
                front = np.flatnonzero(linked[front].any(0) & unseen)
                unseen[front] = False
                first[front] = k
    moved = np.flatnonzero(first != np.arange(n))
    return moved, first[moved]


def _filter(hashes: DataFrame) -> np.ndarray:
    """Bit map of ``row_hash`` modulo its size: it has a 1 for every hash given, and few others."""
    size = FILTER_BITS[0]
    rows = hashes.count()
    while size < min(BITS_PER_ROW * rows, FILTER_BITS[1]):
        size *= 2
    at = F.pmod("row_hash", F.lit(size))
    words = (hashes.groupBy(F.shiftright(at, 5).alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(row_hash, {size}) & 31 as int))")).alias("bits")).toArrow())
    out = np.zeros(size // 32, np.uint32)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out


def _links(docs: DataFrame, members: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Verified links ``a``, ``b`` that connect each group of similar sets.

    ``members`` has, for one row of every clustered set, ``row_hash``,
    ``set_id``, ``n_shingles`` and ``cluster``.  Only the sets of these rows
    are shuffled, not the texts.  Clusters with more than ``BLOCK_SHINGLES`` or
    ``BLOCK_SETS`` are dealt to blocks, and every two blocks meet.
    """
    blocks = F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count(F.lit(1)) / BLOCK_SETS)).cast("int")
    weight = members.groupBy("cluster").agg(blocks.alias("blocks"))
    placed = (members.join(weight, "cluster").select(
        "row_hash", "set_id", "cluster", "blocks",
        F.pmod(F.xxhash64(F.lit(1), "set_id"), F.col("blocks")).cast("int").alias("block")))
    wanted = docs.sparkSession.sparkContext.broadcast(_filter(members))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = SetKeys()
        for batch in batches:
            at = batch.column(0).to_numpy() % (32 * len(wanted.value))
            batch = batch.filter(pa.array((wanted.value[at >> 5] >> (at & 31).astype(np.uint32) & 1).astype(bool)))
            found = [keys.shingles(text).tobytes() for text in texts_as_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["row_hash", "shingles"])

    read_sets = docs.select(_row_hash(), "text").mapInArrow(read, "row_hash long, shingles binary")
    sets = scratch.write(read_sets.join(placed, "row_hash"), "sets")
    other = F.explode(F.expr("sequence(0, blocks - 1)"))
    pairs = (sets.select("set_id", "shingles", "cluster", "blocks", "block", other.alias("other"))
             .where("other <> block or blocks = 1")  # a block meets itself wherever it meets another
             .select(F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other")).alias("unit"),
                     "set_id", "shingles"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for _, rows in grouped(batches, "unit"):
            ids, at = np.unique(rows["set_id"].to_numpy(), return_index=True)
            if len(ids) > 1:
                shingles = rows["shingles"].take(at).to_pylist()
                one, two = _compare([np.frombuffer(s, np.uint64) for s in shingles], percent)
                a.append(ids[one])
                b.append(ids[two])
        if a:
            yield pa.RecordBatch.from_pydict({"a": np.concatenate(a), "b": np.concatenate(b)})

    return pairs.repartition("unit").sortWithinPartitions("unit").mapInArrow(check, "a long, b long")


def near_copy_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group of every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Rows are linked if ``100 * shared shingles >= percent * all shingles`` of
    the two.  Texts of fewer than five words have one shingle, their whole
    sequence.  Returns ``doc_id``, ``row_hash``, ``group_key``
    (one value per group; null without words), ``n_shingles``,
    ``component_id`` (smallest ``doc_id`` of the group) and ``kept``
    (``doc_id`` is that id).  Null, empty and blank texts link with nothing
    and are kept.  Rows without an id join groups but never name one, unless
    the whole group has none.  An empty table gives no rows.
    """
    with Scratch(docs.sparkSession) as scratch:
        rows = materialise(_fingerprints(docs), "fingerprints")
        sets = scratch.write(
            rows.where("set_id is not null").groupBy("set_id")
            .agg(F.min("doc_id").alias("doc_id"), F.min(F.struct("row_hash", "n_shingles", "halves")).alias("row"))
            .select("set_id", "doc_id", "row.*"), "distinct-sets")
        members = scratch.write(sets.drop("halves").join(_clusters(sets, scratch), "set_id"), "members")
        found = connected_components(_links(docs, members, percent, scratch))
        joined = (sets.select("set_id", "doc_id").join(found.withColumnRenamed("node", "set_id"), "set_id"))
        least = joined.groupBy("component").agg(F.min("doc_id").alias("group_id"))
        groups = materialise(
            sets.select("set_id", F.col("doc_id").alias("own_id"))
            .join(joined.join(least, "component").select("set_id", "component", "group_id"), "set_id", "left")
            .select("set_id", F.coalesce("component", "set_id").alias("group_key"),
                    F.when(F.col("component").isNull(), F.col("own_id")).otherwise(F.col("group_id")).alias("group_id")),
            "groups")
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("group_id"))
    return (rows.join(groups, "set_id", "left")
            .select("doc_id", "row_hash", "group_key", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row of each group of near copies, with all its columns.

    The row with the smallest ``doc_id`` stays; among rows that share it, the
    one with the smallest hash.  Rows without words all stay.
    """
    worded = near_copy_groups(docs, percent).where("kept and n_shingles > 0")
    # A group's kept rows share an id, so there is one of them unless ids repeat.
    chosen = worded.groupBy("group_key").agg(F.min("row_hash").alias("hash")).select("hash")
    rows = docs.select(F.struct("*").alias("row"), _row_hash(), F.col("text").rlike(WORD).alias("has_words"))
    once = rows.where("has_words").join(chosen, F.col("row_hash") == F.col("hash")).dropDuplicates(["row_hash"])
    blank = rows.where("has_words is null or not has_words")
    return once.select("row.*").unionByName(blank.select("row.*"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy group of every document at a similarity of 0.85, and whether it stays."""
    return near_copy_groups(load(spark, tables_dir, "documents"), 85).drop("row_hash", "group_key")
