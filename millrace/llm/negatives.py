"""Hard negatives: for each positive of an anchor, the best other-label rows scoring just below it.

The windows of an anchor's positives overlap: each reaches from the positive's
own score down to a share of it.  The positives' scores cut the scores into
disjoint slots.  While vectors are compared, only the best few rows of each
slot are kept, which is all that any window can return.  A window's answer is
then the slots from its positive's downwards, read in falling order until
enough rows lie above its lower limit.

Two passes compare every anchor with every vector, the first for the positives,
the second for the slots.  Anchors and vectors are dealt to blocks of bounded
size, and each pair of blocks is one matrix product that sends on only its best
rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.text import grouped
from millrace.session import Scratch, materialise

#: Anchors and vectors in a block.
BLOCK_ANCHORS = 4_096
BLOCK_VECTORS = 8_192
#: Largest size of a scaled component; larger ones count as this.
_LARGEST = 2**31 - 1
_ANCHORS_AT_ONCE = 512
_FOUND = "anchor_id long, slot long, vec_id long, score long"


def _scaled_rows(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """Usable rows, one per id, with components as integers; shorter vectors are filled up with zeros."""
    x = F.col("embedding")
    usable = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    scaled = F.transform(x, lambda v: F.floor(v.cast("double") * scale))
    held = F.transform(scaled, lambda v: F.greatest(F.lit(-_LARGEST), F.least(F.lit(_LARGEST), v)).cast("int"))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
            .select("vec_id", F.struct(F.col("label").cast("long").alias("label"), held.alias("vector"), is_anchor.alias("is_anchor")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select(F.col("vec_id").cast("long"), "row.*"))
    longest = vectors.agg(F.max(F.size("embedding")).alias("n")).first()["n"] or 0
    return rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0), longest - F.size("vector"))))


def _best_places(scores: np.ndarray, allowed: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of each row's ``keep`` highest allowed scores, equal ones from the left."""
    busy = np.flatnonzero(allowed.any(1))
    columns = scores.shape[1]
    key = np.where(allowed[busy], np.arange(columns) - scores[busy] * columns, np.inf)
    top = np.argpartition(key, min(keep, columns) - 1, axis=1)[:, :keep]
    found = np.isfinite(np.take_along_axis(key, top, 1))
    return np.repeat(busy, found.sum(1)), top[found]


def _slots(scores: np.ndarray, other_label: np.ndarray, limits: np.ndarray, least_percent: int) -> list[np.ndarray]:
    """Which scores lie in each slot: up to its limit, above the next one, and above every window's lower end."""
    lowest = np.nanmin(limits, axis=1, keepdims=True)
    near = other_label & (100 * scores >= least_percent * lowest)
    below = [scores <= limits[:, k, None] for k in range(limits.shape[1])]
    return [near & upper & ~lower for upper, lower in zip(below, [*below[1:], np.zeros_like(near)])]


def _compare_blocks(rows: pa.Table, keep: int, least_percent: int) -> Iterator[pa.RecordBatch]:
    """The best rows of one block for each anchor and slot of another."""
    order = np.argsort(rows["vec_id"].to_numpy(), kind="stable")
    ids, labels, query = (rows[name].to_numpy()[order] for name in ("vec_id", "label", "query"))
    matrix = rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[order].astype(np.float64)
    limits = rows["limits"].take(pa.array(order)).to_pylist()
    anchors, others = np.flatnonzero(query), np.flatnonzero(~query)
    for start in range(0, len(anchors) if len(others) else 0, _ANCHORS_AT_ONCE):
        some = anchors[start: start + _ANCHORS_AT_ONCE]
        scores = np.clip(matrix[some] @ matrix[others].T, -2.0**62, 2.0**62)
        same = labels[some, None] == labels[others]
        if limits[some[0]] is None:
            slots = [same & (ids[some, None] != ids[others])]
        else:
            width = max(len(limits[k]) for k in some)
            upper = np.array([limits[k] + [np.nan] * (width - len(limits[k])) for k in some], np.float64)
            slots = _slots(scores, ~same, upper, least_percent)
        for slot, allowed in enumerate(slots):
            one, two = _best_places(scores, allowed, keep)
            yield pa.RecordBatch.from_pydict({
                "anchor_id": ids[some[one]], "slot": np.full(len(one), slot), "vec_id": ids[others[two]],
                "score": scores[one, two].astype(np.int64)})


def _best_rows(vectors: DataFrame, anchors: DataFrame, keep: int, least_percent: int) -> DataFrame:
    """The ``keep`` best vectors of each anchor and slot.

    ``limits`` of the anchors hold the slots' upper ends in falling order.
    Where they are null, the anchor's own label is searched, as slot 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in grouped(batches, "cell"):
            yield from _compare_blocks(rows, keep, least_percent)

    blocks = [max(1, -(-rows.count() // size)) for rows, size in ((anchors, BLOCK_ANCHORS), (vectors, BLOCK_VECTORS))]

    def dealt(rows: DataFrame, own: int, other: int, cell: str) -> DataFrame:
        """Each row once for every block of the other side."""
        return (rows.withColumn("own", F.pmod(F.xxhash64("vec_id"), F.lit(own)))
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(other - 1))))
                .withColumn("cell", F.expr(cell)).drop("own", "other"))

    columns = ["vec_id", "label", "vector"]
    queries = dealt(anchors.select(*columns, "limits", F.lit(True).alias("query")), *blocks, f"own * {blocks[1]} + other")
    rows = dealt(vectors.select(*columns, F.lit(None).cast("array<long>").alias("limits"), F.lit(False).alias("query")),
                 *blocks[::-1], f"other * {blocks[1]} + own")
    found = queries.unionByName(rows).repartition("cell").sortWithinPartitions("cell").mapInArrow(run, _FOUND)
    place = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(place)).where(F.col("place") <= keep).drop("place")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, scale: int = 256) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (``vec_id``, ``embedding``, ``label``) that ``is_anchor`` selects.

    A score is the inner product of two vectors whose components were
    multiplied by ``scale`` and rounded down.  An anchor's positives are the
    ``positives`` other rows of its label with the highest scores.  For each of
    them come the ``negatives`` highest-scoring rows of other labels among
    those from ``least_percent`` of the positive's score up to that score.
    Equal scores are taken by the smaller ``vec_id``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows with a null id, label or
    vector, or a null or non-finite component, take no part.  Shorter vectors
    count as filled up with zeros.  Of rows with the same id one counts, that
    with the least label and vector.  Scores beyond 2**39 are rounded.  Other
    columns are ignored; an empty table gives no rows.
    """
    with Scratch(vectors.sparkSession) as scratch:
        rows = scratch.write(_scaled_rows(vectors, is_anchor, scale), "vectors")
        anchors = rows.where("is_anchor")
        best = scratch.write(
            _best_rows(rows, anchors.withColumn("limits", F.lit(None).cast("array<long>")), positives, least_percent), "positives")
        limits = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
            F.sort_array(F.collect_set("score"), asc=False).alias("limits"))
        slots = scratch.write(_best_rows(rows, anchors.join(limits, "vec_id"), negatives, least_percent), "slots")
        # At most ``positives`` times ``negatives`` rows an anchor.
        falling = slots.groupBy("anchor_id").agg(
            F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id", "slot"))).alias("found"))
        upper = F.col("positive_score")
        windows = (
            best.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
            .join(limits.withColumnRenamed("vec_id", "anchor_id"), "anchor_id").join(falling, "anchor_id")
            .withColumn("own_slot", F.array_position("limits", upper) - 1)
            .withColumn("window", F.slice(F.filter("found", lambda f: (f["slot"] >= F.col("own_slot"))
                                                   & (-100 * f["order"] >= least_percent * upper)), 1, negatives)))
        return materialise(
            windows.select("anchor_id", "positive_id", "positive_score", F.posexplode("window").alias("place", "negative"))
            .select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"),
                    F.col("negative.vec_id").alias("negative_id"), "positive_score",
                    (-F.col("negative.order")).alias("negative_score")), "hard-negatives")
