"""Sharding documents so that equal ones share a shard and shards stay even.

Balanced label propagation: every document starts in a shard chosen by hash.
Round by round, the documents of a text move to the shard that most of them
are in already.  Quotas limit the moves into a shard to its room and to what
leaves it in the same round; a text moves as a whole or waits.  Rounds end once
no link is cut any more or quotas block the rest.

What quotas block is settled from counts, the largest groups first: a group is
torn only if no shard has room for it at its turn; besides groups larger than a
shard, these are fewer than the shards.  Documents without copies fill the
shards up to equal counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.numbering import bucket_count, running_total
from millrace.session import Scratch, materialise
from millrace.sources.inputs import load

SHARDS = 8
MAX_ROUNDS = 8


def accepted_shares(flows: dict[tuple[int, int], int], load: list[int], quota: list[int]) -> list[float]:
    """Share of the moves into each shard that keeps all shards within their quotas.

    ``flows`` has the rows that want to move from one shard to another.  Less
    movement into one shard also leaves less room where those rows stay, so
    the shares fall until they agree.
    """
    shards = range(len(quota))
    wanted = [sum(n for (_, to), n in flows.items() if to == k) for k in shards]
    share = [1.0] * len(quota)
    for _ in range(100):
        leaves = [sum(n * share[to] for (origin, to), n in flows.items() if origin == k) for k in shards]
        share = [min(share[k], max(0.0, quota[k] - load[k] + leaves[k]) / wanted[k]) if wanted[k] else 1.0 for k in shards]
    return share


def propagate_labels(parts: DataFrame, quota: list[int], scratch: Scratch, rounds: int = MAX_ROUNDS) -> tuple[DataFrame, list[int]]:
    """Gather groups of linked rows in common shards, round by round.

    ``parts`` has the ``n`` rows of each group ``leader`` in each ``shard``.
    Returns it after the last round, and how many rows lay outside their
    group's main shard at the start of each round.  Groups larger than a
    shard stay spread.
    """
    cut: list[int] = []
    full: list[int] = []
    for turn in range(rounds):
        tie = F.xxhash64("leader", "shard", F.lit(turn))
        best = F.max_by("shard", F.struct(~F.col("shard").isin(full), "n", tie))
        wanted = parts.groupBy("leader").agg(best.alias("target"), F.sum("n").alias("whole"), F.max("n").alias("most"))
        moves = scratch.write(parts.join(wanted.where(F.col("whole") <= min(quota)), "leader", "left"), "moves")
        # At most one row for each pair of shards.
        found = moves.groupBy("shard", "target").agg(F.sum("n").alias("n")).collect()
        apart = moves.where("target is not null").groupBy("leader").agg((F.first("whole") - F.first("most")).alias("n"))
        cut.append(apart.agg(F.sum("n").alias("n")).first()["n"] or 0)
        if not cut[-1] or len(cut) > 2 and cut[-1] == cut[-3]:
            break
        load = [sum(r["n"] for r in found if r["shard"] == k) for k in range(len(quota))]
        flows = {(r["shard"], r["target"]): r["n"] for r in found if r["target"] not in (None, r["shard"])}
        share = accepted_shares(flows, load, quota)
        full = [k for k, accepted in enumerate(share) if accepted < 0.01]
        draw = F.pmod(F.xxhash64(F.lit(turn), "leader"), F.lit(1_000_000)) / 1_000_000
        moved = F.when(draw < F.element_at(F.array(*map(F.lit, share)), F.col("target") + 1), F.col("target"))
        parts = scratch.write(moves.select("leader", F.coalesce(moved, "shard").alias("shard"), "n")
                              .groupBy("leader", "shard").agg(F.sum("n").alias("n")), "parts")
    return parts, cut


def plan_moves(groups: dict[tuple[int, int], int], quota: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Where groups go, given how many there are of each (size, shard).

    Returns (size, shard, first, end, target): of the groups of that size that
    start in that shard, those numbered from ``first`` up to ``end`` go to
    ``target``.  Groups that are not listed fit into no shard as a whole.
    """
    room, moves = list(quota), []
    for size in sorted({size for size, _ in groups}, reverse=True):
        left = {}
        for shard in range(len(quota)):
            n = groups.get((size, shard), 0)
            stay = min(n, room[shard] // size)
            room[shard] -= stay * size
            if stay:
                moves.append((size, shard, 0, stay, shard))
            left[shard] = (stay, n)
        for shard, (first, n) in left.items():
            for target in sorted(range(len(quota)), key=lambda k: -room[k]):
                end = min(n, first + room[target] // size)
                if end > first:
                    moves.append((size, shard, first, end, target))
                    room[target] -= (end - first) * size
                    first = end
    return moves


def settle(groups: DataFrame, parts: DataFrame, quota: list[int], scratch: Scratch) -> DataFrame:
    """Adds ``shard`` and ``whole`` to ``groups`` (``leader``, ``n`` members; other columns stay).

    A group goes to the shard that has most of its ``parts``, or to another
    one with room.  The groups marked ``whole`` fit into their shards together.
    """
    shards = len(quota)
    main = parts.groupBy("leader").agg(F.max_by("shard", F.struct("n", "shard")).alias("shard"))
    start = scratch.write(groups.join(main, "leader"), "groups")
    counts = start.groupBy("n", "shard").agg(F.count(F.lit(1)).alias("groups")).collect()
    moves = plan_moves({(r["n"], r["shard"]): r["groups"] for r in counts}, quota)
    half = bucket_count(sum(r["groups"] for r in counts))
    numbered = running_total(
        start.withColumn("kind", F.col("n") * shards + F.col("shard"))
        .withColumn("bucket", F.pmod(F.xxhash64("leader", F.lit("bucket")), F.lit(half))).withColumn("one", F.lit(1)),
        "kind", "bucket", ["leader"], "one", "number").drop("bucket", "one")
    plan = groups.sparkSession.createDataFrame(
        [(size * shards + shard, first, end, target) for size, shard, first, end, target in moves],
        "of long, first long, end long, target int")
    # The plan has a few rows for each size of group, however many groups there are.
    return (numbered.join(F.broadcast(plan), (F.col("kind") == F.col("of")) & (F.col("number") >= F.col("first"))
                          & (F.col("number") < F.col("end")), "left")
            .withColumn("whole", F.col("target").isNotNull()).withColumn("shard", F.coalesce("target", "shard"))
            .select(*groups.columns, "shard", "whole"))


def shard_evenly(rows: DataFrame, groups: DataFrame, same: list[str], shards: int = SHARDS) -> DataFrame:
    """Adds ``shard`` and ``slot`` to ``rows``; shard counts differ by one at most.

    ``rows`` has a unique ``row_id``; ``groups`` has the ``leader`` and the
    ``n`` members of each group of rows that agree in the columns ``same``.
    Slots count from 0 in each shard without gaps.
    """
    total = rows.count()
    quota = [total // shards + (k < total % shards) for k in range(shards)]
    with Scratch(rows.sparkSession) as scratch:
        groups = scratch.write(groups, "copies")
        by_hash = F.pmod(F.xxhash64("row_id"), F.lit(shards)).cast("int")
        parts = scratch.write(rows.join(groups.drop("n"), same).groupBy("leader", by_hash.alias("shard"))
                              .agg(F.count(F.lit(1)).alias("n")), "parts")
        parts, _ = propagate_labels(parts, quota, scratch)
        placed = scratch.write(settle(groups, parts, quota, scratch).drop("leader", "n"), "placed")
        part = bucket_count(total)
        # Whole groups come first in a shard, then torn ones, so that the rows beyond its quota are never of a whole group.
        order = F.when(F.col("whole"), 0).when(~F.col("whole"), 1).otherwise(2)
        start = (rows.join(placed, same, "left")
                 .withColumn("bucket", F.pmod(F.xxhash64("row_id", F.lit("bucket")), F.lit(part)) + order * part)
                 .withColumn("shard", F.coalesce("shard", by_hash))
                 .withColumn("one", F.lit(1)).drop("whole"))
        numbered = materialise(running_total(start, "shard", "bucket", ["row_id"], "one", "slot").drop("bucket", "one"),
                               "numbered")
    count = {r["shard"]: r["n"] for r in numbered.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}
    # Rows beyond a quota are numbered through and fill the shards below theirs in turn.
    over, place = F.lit(None).cast("long"), F.lit(None).cast("struct<shard:int,slot:long>")
    extra = free = 0
    for k in range(shards):
        over = F.when(F.col("shard") == k, F.col("slot") - quota[k] + extra).otherwise(over)
        extra += max(0, count.get(k, 0) - quota[k])
    for k in reversed(range(shards)):
        room = max(0, quota[k] - count.get(k, 0))
        first = free
        free += room
        place = F.when((F.col("over") >= first) & (F.col("over") < free),
                       F.struct(F.lit(k).alias("shard"), (F.col("over") - first + count.get(k, 0)).alias("slot"))
                       ).otherwise(place)
    limit = F.element_at(F.array(*map(F.lit, quota)), F.col("shard") + 1)
    stays = F.struct("shard", F.col("slot").cast("long").alias("slot"))
    return (numbered.withColumn("over", over)
            .withColumn("place", F.when(F.col("slot") < limit, stays).otherwise(place))
            .drop("shard", "slot", "over").select("*", "place.*").drop("place"))


def place_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every row of ``docs`` (``doc_id``, ``text``), equal texts together where they fit.

    Also returns ``size`` (bytes of the text plus one) and ``text_crc32``.
    Null counts as the empty text; rows repeated in ``docs`` are placed each;
    other columns are ignored; an empty table gives no rows.  A group of equal
    texts larger than a shard spreads over several.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialise(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
        F.monotonically_increasing_id().alias("row_id")), "sizes")
    same = ["text_hash", "text_crc32", "size"]
    groups = rows.groupBy(*same).agg(F.min("row_id").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return shard_evenly(rows, groups, same, shards).drop("text_hash")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of all documents with equal row counts; copies of a text share a shard where they fit."""
    return place_documents(load(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
