"""Near-duplicate embeddings by an exact range join in a metric space.

Unit vectors with a cosine of at least ``t`` lie within the distance
``r = sqrt(2 - 2 t)``.  Pivots split the vectors into cells, each vector going
to its nearest pivot.  By the triangle inequality a vector can have a partner
in another cell only if it lies within ``r`` of the boundary between the two
pivots, so it is copied to those cells alone.  Large cells are dealt to
blocks, and every two blocks are joined on their own by matrix products.

The join is exact for any data.  How many copies the boundaries save depends on
how well the vectors cluster: without clusters every block meets every other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.graph import connected_components
from millrace.llm.text import grouped
from millrace.session import Scratch, materialise
from millrace.sources.inputs import load

#: Distinct vectors in a block; a task holds two blocks.
BLOCK_VECTORS = 8_192
MAX_PIVOTS = 1_024
_ROWS_AT_ONCE = 1_024


def _unit_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """``vec_id``, the unit vector as float64 bytes and its hash as ``node``; both null if it has none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, units = [], []
            for value in batch.column(1).to_pylist():
                x = np.zeros(size)
                if value is not None and None not in value:
                    x[:len(value)] = value
                # Scaling first keeps the squares of very large and very small components in range.
                largest = np.abs(x).max(initial=0)
                usable = np.isfinite(largest) and largest > 0
                unit = None
                if usable:
                    x = x / largest
                    unit = (x / np.sqrt(x @ x)).tobytes()
                units.append(unit)
                nodes.append(xxhash.xxh64_intdigest(unit) - (1 << 63) if usable else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(nodes, pa.int64()), pa.array(units, pa.binary())], ["vec_id", "node", "unit"])

    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(
        run, "vec_id long, node long, unit binary")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist())).reshape(len(column), -1)


def _linked(left: np.ndarray, right: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs with a cosine of at least ``least``, decided in double precision."""
    margin = 1e-5
    one, two = np.nonzero(left.astype(np.float32) @ right.astype(np.float32).T >= least - margin)
    exact = np.concatenate([np.einsum("ij,ij->i", left[one[k: k + 65_536]], right[two[k: k + 65_536]])
                            for k in range(0, len(one), 65_536)] or [np.zeros(0)])
    return one[exact >= least], two[exact >= least]


def _join_blocks(rows: pa.Table, least: float) -> dict[str, np.ndarray]:
    """Links between the two blocks in ``rows`` (or inside the only one).

    For each vector with links: how many vectors it links to, and the first
    vector that it reaches here.
    """
    node, copies, block = (rows[name].to_numpy() for name in ("node", "copies", "block"))
    unit = _matrix(rows["unit"])
    inside = bool((rows["other"].to_numpy() == block).all())
    left = np.arange(len(node)) if inside else np.flatnonzero(block == block.min())
    right = left if inside else np.flatnonzero(block != block.min())
    count = np.zeros(len(node), np.int64)
    first = np.arange(len(node))
    for start in range(0, len(left) if len(right) else 0, _ROWS_AT_ONCE):
        some = left[start: start + _ROWS_AT_ONCE]
        one, two = _linked(unit[some], unit[right], least)
        one, two = some[one], right[two]
        one, two = one[one != two], two[one != two]
        np.add.at(count, one, copies[two])
        if not inside:
            np.add.at(count, two, copies[one])
        while len(one):
            low = np.minimum(first[one], first[two])
            known = first.copy()
            np.minimum.at(first, one, low)
            np.minimum.at(first, two, low)
            np.minimum.at(first, known[one], low)
            np.minimum.at(first, known[two], low)
            first = first[first]
            if (first == known).all():
                break
    found = count > 0
    return {"node": node[found], "links": count[found], "first": node[first[found]]}


def _links(units: DataFrame, least: float, scratch: Scratch) -> DataFrame:
    """``node``, ``links`` and ``first`` from every pair of blocks that can hold links."""
    total = units.count()
    wanted = min(MAX_PIVOTS, max(1, total // BLOCK_VECTORS))
    chosen = units.orderBy(F.xxhash64("node"), "node").limit(wanted).select("unit").toArrow()["unit"]
    pivots = _matrix(chosen) if total else np.zeros((1, 1))
    # The distance of two unit vectors follows from their product.
    gaps = np.sqrt(np.maximum(0, 2 - 2 * (pivots @ pivots.T)))
    reach = np.sqrt(2 - 2 * least) + 1e-9

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = (_matrix(batch.column("unit")) @ pivots.T).argmax(1) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int64())], [*batch.schema.names, "cell"])

    placed = scratch.write(units.mapInArrow(assign, "node long, copies long, unit binary, cell long"), "cells")
    sizes = {r["cell"]: r["n"] for r in placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).collect()}
    parts = np.array([-(-sizes.get(k, 0) // BLOCK_VECTORS) for k in range(len(pivots))])
    start = np.cumsum(parts) - parts
    cell_of = np.repeat(np.arange(len(parts)), parts)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            near = _matrix(batch.column("unit")) @ pivots.T
            cell = batch.column("cell").to_numpy()
            own = np.take_along_axis(near, cell[:, None], 1)
            # Distance to the plane between the own pivot and another, times the pivots' distance.
            reached = own - near <= reach * gaps[cell]
            block = start[cell] + np.abs(batch.column("node").to_numpy() >> 3) % parts[cell]
            for other in range(len(cell_of)):
                rows = np.flatnonzero(reached[:, cell_of[other]])
                mine = block[rows]
                unit = np.minimum(mine, other) * len(cell_of) + np.maximum(mine, other)
                part = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(unit), pa.array(mine), pa.array(np.full(len(rows), other)), *part.columns[:3]],
                    ["pair", "block", "other", "node", "copies", "unit"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in grouped(batches, "pair"):
            yield pa.RecordBatch.from_pydict(_join_blocks(rows, least))

    schema = "pair long, block long, other long, node long, copies long, unit binary"
    return (placed.mapInArrow(send, schema).repartition("pair").sortWithinPartitions("pair")
            .mapInArrow(join, "node long, links long, first long"))


def similar_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Links and group of every row of ``vectors`` (``vec_id``, ``embedding``; other columns are ignored).

    Two vectors are linked if their cosine is ``least`` or more.  Returns
    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (smallest ``vec_id`` reachable by links) and ``kept`` (``vec_id`` is that
    id).  Vectors that are null, empty or zero, or hold null or non-finite
    components, link with nothing and are kept.  Shorter vectors count as
    filled up with zeros.  Copies are compared once and count as links of each
    other.  An empty table gives no rows.
    """
    size = vectors.agg(F.max(F.size("embedding")).alias("n")).first()["n"]
    with Scratch(vectors.sparkSession) as scratch:
        rows = scratch.write(_unit_vectors(vectors, max(1, size or 1)), "units")
        units = scratch.write(rows.where("node is not null").groupBy("node").agg(
            F.count(F.lit(1)).alias("copies"), F.first("unit").alias("unit")), "distinct-units")
        found = scratch.write(_links(units, least, scratch), "links")
        groups = connected_components(found.select(F.col("node").alias("a"), F.col("first").alias("b")))
        links = found.groupBy("node").agg(F.sum("links").alias("links"))
        known = scratch.write(
            rows.drop("unit").join(units.drop("unit"), "node", "left").join(links, "node", "left")
            .join(groups, "node", "left")
            .withColumn("component", F.coalesce("component", "node")), "grouped")
        least_id = (known.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("group_id")))
        return materialise(
            known.join(least_id, "component", "left").select(
                "vec_id", (F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.when(F.col("component").isNull(), F.col("vec_id")).otherwise(F.col("group_id")).alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))), "similar-vectors")


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group and number of links of every embedding at a cosine of 0.9."""
    return similar_vectors(load(spark, tables_dir, "embeddings"))
