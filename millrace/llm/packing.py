"""Packing documents into training sequences without padding or mixing.

Each document's token ids, closed by an end id, are cut into pieces whose
lengths are powers of two: full-length pieces first, then the binary digits of
the rest.  A piece is a sequence of its own, so no sequence crosses documents
and none is padded.  Sequences of one length form a bucket; a trainer draws
each batch from one bucket and varies the batch size with the length.

The work is one pass over the documents without a shuffle, so a large source
or a very long document costs only its own encoding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from millrace.llm.tokens import shared_encoder
from millrace.sources.inputs import load

MAX_LENGTH = 1024
END_ID = 0
_ROWS_PER_BATCH = 2_000
_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, bucket int, "
           "sequence_id long, offset long, ids_crc32 long, ids binary")


def binary_lengths(total: int, longest: int = MAX_LENGTH) -> list[int]:
    """``total`` as a sum of powers of two, largest first, none above ``longest`` (a power of two)."""
    whole, rest = divmod(total, longest)
    return [longest] * whole + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def pack(docs: DataFrame, tokenizer: str | None = None, longest: int = MAX_LENGTH,
         end_id: int = END_ID) -> DataFrame:
    """One row per piece of every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``ids`` holds the piece as little-endian unsigned 32-bit ids and
    ``ids_crc32`` its checksum; ``start`` counts the document's ids before it
    and ``doc_tokens`` all of them with the end id.  ``bucket`` is the base-two
    logarithm of the length.  ``sequence_id`` is unique, and ids of one bucket
    form one range; ``offset`` is 0, as a piece fills its sequence.

    A null or empty text is the end id alone.  Rows repeated in ``docs`` are
    packed as often as they occur; an empty table gives no rows.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        end = end_id.to_bytes(4, "little")
        task = TaskContext.get().partitionId()
        made = [0] * longest.bit_length()
        rows: list[tuple] = []

        def flush() -> pa.RecordBatch:
            columns = [pa.array(values, kind.type) for values, kind in zip(zip(*rows), schema)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                start, total = 0, len(ids) // 4
                for length in binary_lengths(total, longest):
                    piece = ids[4 * start: 4 * (start + length)]
                    bucket = length.bit_length() - 1
                    # bucket, then task, then a count within both
                    sequence = bucket << 58 | task << 34 | made[bucket]
                    made[bucket] += 1
                    rows.append((doc_id, start, length, total, bucket, sequence, 0, zlib.crc32(piece), piece))
                    start += length
                    if len(rows) >= _ROWS_PER_BATCH:
                        yield flush()
        if rows:
            yield flush()
        encoder.clear()  # the worker may go on to other work

    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("doc_tokens", pa.int64()), ("bucket", pa.int32()), ("sequence_id", pa.int64()),
                        ("offset", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary())])
    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(pieces, _SCHEMA)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token of every document ends up: each piece with its sequence and checksum."""
    return pack(load(spark, tables_dir, "documents")).drop("ids")
