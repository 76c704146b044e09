"""Ranked lexical search of a stated set of queries over all documents.

The index holds what each query term adds to each document's score, its
impact.  Documents are dealt to shards of bounded size.  A shard reads the lists
of a query's terms from the highest impact downwards.  What a document has
shown so far is its lower score; adding the next unread impact of every list
in which it has not appeared gives its upper score.  Reading goes on until
every document that could still rank has equal lower and upper scores, so
members, ties and scores are final.  The shards' best rows are then merged.

No document is looked up by itself: a score is complete once the lists are read
far enough, to their end where a document lacks a term.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.text import grouped, texts_as_bytes
from millrace.session import Scratch, materialise
from millrace.sources.inputs import load

#: Index entries, and terms of queries, that a task holds at a time.
SHARD_ENTRIES = 1_000_000
#: Letters, digits and all characters beyond ASCII make up terms; A to Z are lower-cased.
_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Stands for a null id while ids are compared, so null comes last.
_NO_ID = 2**63 - 1


def _terms(rows: DataFrame) -> DataFrame:
    """``row``, ``id``, ``length`` and a row for each distinct term of ``text`` with its ``count``.

    Each input row also gives one row without a term.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Counter(text.translate(_TERM_BYTES).split()) for text in texts_as_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("id"), pa.array([f.total() for f in found], pa.int64()),
                 pa.array([[None, *f] for f in found], pa.list_(pa.string())),
                 pa.array([[0, *f.values()] for f in found], pa.list_(pa.int64()))], ["row", "id", "length", "term", "count"])

    counted = rows.mapInArrow(run, "row long, id long, length long, term array<string>, count array<long>")
    return counted.select("row", "id", "length", F.inline(F.arrays_zip("term", "count")))


def _numbered(table: DataFrame, key: str) -> DataFrame:
    return table.select(F.monotonically_increasing_id().alias("row"),
                        F.coalesce(F.col(key).cast("long"), F.lit(_NO_ID)).alias("id"), "text")


def _index(documents: DataFrame, wanted: DataFrame, scratch: Scratch) -> DataFrame:
    """``row``, ``id``, ``term`` and ``impact`` for each document and each ``wanted`` term in it."""
    counts = scratch.write(
        _terms(_numbered(documents, "doc_id")).join(wanted.withColumn("wanted", F.lit(True)), "term", "left")
        .where("wanted or term is null").drop("wanted"), "term-counts")
    total = counts.where("term is null").agg(
        F.count_if(F.col("length") > 0).alias("documents"), F.coalesce(F.sum("length"), F.lit(0)).alias("terms")).first()
    entries = counts.where("term is not null")
    rarity = (2.0 * total["documents"] + 2) / (2.0 * F.count(F.lit(1)) + 1)
    # Stored first, so that Spark knows how few terms there are before it joins them.
    weights = scratch.write(entries.groupBy("term").agg(F.floor(1000 * F.log(rarity)).alias("weight")), "weights")
    # A decimal, since the product passes 64 bits in a large corpus.
    size = F.expr(f"10 + (cast(length as decimal(20)) * {90 * total['documents']}BD) div {max(total['terms'], 1)}BD")
    return (entries.join(weights, "term").withColumn("size", size)
            .select("row", "id", "term", F.expr("weight * ((1000000000 * count) div (1000 * count + 8 * size))").alias("impact")))


def _resolve(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the ``keep`` best, and their final scores.

    Each list has places of documents and their impacts in falling order.
    """
    lower = np.zeros(documents, np.int64)
    unseen = np.ones((len(lists), documents))
    read = [0] * len(lists)
    while True:
        ahead = np.array([impacts[k] if k < len(impacts) else 0 for k, (_, impacts) in zip(read, lists)], np.float64)
        missing = ahead @ unseen
        least = np.partition(lower, -keep)[-keep] if documents > keep else 0
        open_ones = (lower + missing >= max(least, 1))
        if not missing[open_ones].any():
            found = np.flatnonzero(open_ones)
            return found, lower[found]
        # Read all lists down to the same impact.
        limit = ahead.max() / 2
        for number, (places, impacts) in enumerate(lists):
            if ahead[number] > limit:
                end = np.searchsorted(-impacts, -limit)
                some = slice(read[number], end)
                lower[places[some]] += impacts[some]
                unseen[number, places[some]] = 0
                read[number] = end


class _Shard:
    """The lists of one shard's documents by term, highest impact first."""

    def __init__(self, entries: pa.Table):
        terms = entries["term"].combine_chunks().dictionary_encode()
        term, impact = terms.indices.to_numpy(), entries["impact"].to_numpy()
        order = np.lexsort((-impact, term))
        self.rows, first, place = np.unique(entries["row"].to_numpy(), return_index=True, return_inverse=True)
        self.ids = entries["id"].to_numpy()[first]
        ends = np.cumsum(np.bincount(term))
        self.lists = {name: (place[order[start:end]], impact[order[start:end]])
                      for name, start, end in zip(terms.dictionary.to_pylist(), [0, *ends], ends)}

    def search(self, queries: pa.Table, keep: int) -> Iterator[pa.RecordBatch]:
        query = queries["id"].to_numpy()
        order = np.argsort(query, kind="stable")
        terms = queries["term"].take(pa.array(order)).to_pylist()
        names, starts = np.unique(query[order], return_index=True)
        for name, start, end in zip(names, starts, [*starts[1:], len(order)]):
            lists = [self.lists[t] for t in terms[start:end] if t in self.lists]
            if lists:
                found, scores = _resolve(lists, len(self.rows), keep)
                best = np.lexsort((self.rows[found], self.ids[found], -scores))[:keep]
                found = found[best]
                yield pa.RecordBatch.from_pydict({
                    "query": np.full(len(found), name), "id": self.ids[found], "row": self.rows[found], "score": scores[best]})


def ranked_search(documents: DataFrame, queries: DataFrame, keep: int = 10) -> DataFrame:
    """The ``keep`` best ``documents`` (``doc_id``, ``text``) for each of ``queries`` (``item_id``, ``text``).

    A document's score adds up the weights of the query's terms in it, rarer
    terms weighing more, with less for each further occurrence and for long
    documents.  Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``;
    only scores above 0 rank, and equal ones by ``doc_id``, null last.

    Null and empty texts have no terms and never match.  Rows of ``documents``
    with the same id rank on their own; rows of ``queries`` with the same id are
    one query.  Other columns are ignored, and empty tables give no rows.
    """
    with Scratch(documents.sparkSession) as scratch:
        asked = scratch.write(_terms(_numbered(queries, "item_id")).where("term is not null").select("id", "term").distinct(), "queries")
        index = scratch.write(_index(documents, asked.select("term").distinct(), scratch), "index")
        shards, blocks = (max(1, -(-table.count() // SHARD_ENTRIES)) for table in (index, asked))
        # A shard's lists come first in its partition, then block by block all queries.
        lists = index.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards))).withColumn("part", F.col("shard") * (blocks + 1))
        sent = (asked.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
                .withColumn("part", F.col("shard") * (blocks + 1) + 1 + F.pmod(F.xxhash64("id"), F.lit(blocks))))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard = number = None
            for part, rows in grouped(batches, "part"):
                if part % (blocks + 1) == 0:
                    shard, number = _Shard(rows), part // (blocks + 1)
                elif number == part // (blocks + 1):
                    yield from shard.search(rows, keep)

        found = (lists.unionByName(sent, allowMissingColumns=True).repartition("shard").sortWithinPartitions("part")
                 .mapInArrow(run, "query long, id long, row long, score long"))
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id", "row"))
        return materialise(
            found.withColumn("rank", rank).where(F.col("rank") <= keep)
            .select(F.nullif("query", F.lit(_NO_ID)).alias("item_id"), "rank", F.nullif("id", F.lit(_NO_ID)).alias("doc_id"), "score"),
            "ranked-documents")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))
