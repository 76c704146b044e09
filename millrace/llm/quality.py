"""Text quality scores from a factorisation machine.

The features of a text are its hashed words, binned statistics of its
structure (symbols, capitals, digits, repeated words and lines, word and line
lengths) and its size.  The machine adds a weight per feature and a low-rank
interaction per pair of features; the sum-of-squares identity scores all pairs
in time linear in the number of features.

Labels mark good (1) and bad (0) texts.  Training uses a bounded sample of
labelled rows, so the model is small and is sent to every task; scoring is one
pass over the documents without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.llm.text import WordHashes, texts_as_bytes
from millrace.sources.inputs import load

#: Labelled rows that training reads at most, drawn by a hash of their id.
MAX_TRAINING_ROWS = 12_000

_WORD_BITS = 14
_BINS = 12
_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_SYMBOLS = b"#*$%&|<>"
_MARKS = b".,;:!?"
_STATISTICS = 10
SIZE = (1 << _WORD_BITS) + _STATISTICS * _BINS


@dataclass(frozen=True)
class Features:
    """Sparse rows: ``index`` and ``value`` of the entries, and where each row starts."""

    index: np.ndarray
    value: np.ndarray
    start: np.ndarray

    def rows(self, chosen: np.ndarray) -> Features:
        end = np.r_[self.start[1:], len(self.index)]
        lengths = end[chosen] - self.start[chosen]
        start = np.r_[0, np.cumsum(lengths)[:-1]]
        take = np.arange(lengths.sum()) + np.repeat(self.start[chosen] - start, lengths)
        return Features(self.index[take], self.value[take], start)


def _share(part: int, whole: int) -> int:
    """Bin of a share; small shares get finer bins."""
    return min(_BINS - 1, int(_BINS * (part / whole) ** 0.5)) if whole else 0


def _without(text: bytes, some: bytes) -> int:
    return len(text) - len(text.translate(None, some))


def features(texts: list[bytes], known: WordHashes) -> Features:
    """Features of each text; the empty text has its structure only."""
    parts, weights, lengths = [], [], []
    for text in texts:
        words = text.lower().split()
        found = np.unique(known.of(words) & ((1 << _WORD_BITS) - 1))
        lines = [line for line in text.split(b"\n") if line.strip()]
        n, letters = len(words), sum(map(len, words))
        bins = (
            min(_BINS - 1, n.bit_length()),
            min(_BINS - 1, letters // n if n else 0),
            min(_BINS - 1, (n // len(lines)).bit_length() if lines else 0),
            _share(_without(text, _SYMBOLS), letters),
            _share(_without(text, _UPPER), letters),
            _share(_without(text, _DIGITS), letters),
            _share(_without(text, _MARKS), letters),
            _share(n - len(set(words)), n),
            _share(n - len(set(zip(words, words[1:], words[2:]))) - 2, n) if n > 2 else 0,
            _share(len(lines) - len(set(lines)), len(lines)),
        )
        parts += [found, (1 << _WORD_BITS) + np.arange(_STATISTICS) * _BINS + bins]
        weights += [np.full(len(found), max(1, len(found)) ** -0.5), np.ones(_STATISTICS)]
        lengths.append(len(found) + _STATISTICS)
    return Features(np.concatenate(parts), np.concatenate(weights), np.r_[0, np.cumsum(lengths)[:-1]])


class FactorisationMachine:
    """Logistic factorisation machine over ``SIZE`` features."""

    def __init__(self, rank: int = 8, seed: int = 7):
        self.bias = 0.0
        self.weight = np.zeros(SIZE)
        self.factor = np.random.default_rng(seed).normal(0, 0.05, (SIZE, rank))

    def _sums(self, x: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        part = self.factor[x.index] * x.value[:, None]
        total = np.add.reduceat(part, x.start)
        pairs = (total ** 2 - np.add.reduceat(part ** 2, x.start)).sum(1) / 2
        return part, total, self.bias + np.add.reduceat(self.weight[x.index] * x.value, x.start) + pairs

    def score(self, x: Features) -> np.ndarray:
        """Probability of label 1 for each row."""
        return 1 / (1 + np.exp(-np.clip(self._sums(x)[2], -30, 30)))

    def fit(self, x: Features, label: np.ndarray, epochs: int = 8, rate: float = 0.02,
            decay: float = 1e-4, batch: int = 256, seed: int = 7) -> FactorisationMachine:
        """Adam steps on the logistic loss over shuffled batches."""
        if not len(label):
            return self
        random = np.random.default_rng(seed)
        share = (label.sum() + 1) / (len(label) + 2)
        self.bias = float(np.log(share / (1 - share)))
        rank = self.factor.shape[1]
        state = [np.zeros((SIZE, rank + 1)) for _ in range(2)]
        step = 0
        for _ in range(epochs):
            order = random.permutation(len(label))
            for start in range(0, len(order), batch):
                chosen = order[start: start + batch]
                some = x.rows(chosen)
                part, total, raw = self._sums(some)
                error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - label[chosen]) / len(chosen)
                lengths = np.diff(np.r_[some.start, len(some.index)])
                pull = np.repeat(error, lengths) * some.value
                slope = np.empty((SIZE, rank + 1))
                slope[:, 0] = np.bincount(some.index, pull, SIZE)
                inner = pull[:, None] * (np.repeat(total, lengths, axis=0) - part)
                for k in range(rank):
                    slope[:, k + 1] = np.bincount(some.index, inner[:, k], SIZE)
                slope[:, 0] += decay * self.weight
                slope[:, 1:] += decay * self.factor
                step += 1
                state[0] += 0.1 * (slope - state[0])
                state[1] += 0.01 * (slope ** 2 - state[1])
                move = rate * state[0] / (1 - 0.9 ** step) / (np.sqrt(state[1] / (1 - 0.99 ** step)) + 1e-8)
                self.weight -= move[:, 0]
                self.factor -= move[:, 1:]
                self.bias -= rate * float(error.sum())
        return self


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> FactorisationMachine:
    """Fit the machine to ``labels`` (``doc_id``, ``quality``) of texts in ``docs``.

    At most ``max_rows`` labelled ids take part, chosen by a hash of the id;
    only their features reach the driver.  Ids whose labels disagree are left
    out.  Without labels every text scores one half.
    """
    chosen = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg(F.min("quality").alias("label"), F.max("quality").alias("other"))
              .where("label = other").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
              .select("doc_id", F.col("label").cast("int").alias("label")))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for k in range(batch.num_rows):
                found = features(texts_as_bytes(batch.column(1).slice(k, 1)), known)
                yield pa.RecordBatch.from_pydict(
                    {"label": batch.column(0).slice(k, 1), "index": [found.index.astype("<i4").tobytes()],
                     "value": [found.value.astype("<f4").tobytes()]})

    rows = (docs.select("doc_id", "text").join(chosen, "doc_id").select("label", "text")
            .mapInArrow(extract, "label int, index binary, value binary").limit(2 * max_rows).toArrow())
    if not rows.num_rows:
        return FactorisationMachine()
    index = [np.frombuffer(x, "<i4") for x in rows["index"].to_pylist()]
    x = Features(np.concatenate(index), np.concatenate([np.frombuffer(v, "<f4") for v in rows["value"].to_pylist()]),
                 np.r_[0, np.cumsum([len(k) for k in index])[:-1]])
    return FactorisationMachine().fit(x, rows["label"].to_numpy().astype(float))


def quality_scores(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for every row of ``docs``.

    Null texts score as empty ones, from their structure alone.  Equal texts
    score alike, other columns are ignored, and an empty table gives no rows.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            if batch.num_rows:
                score = _score(model, batch.column(1), known)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], ["doc_id", "score"])

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(scored, "doc_id long, score double")


def _score(model: FactorisationMachine, texts: pa.Array, known: WordHashes, at_once: int = 200) -> np.ndarray:
    return np.concatenate([model.score(features(texts_as_bytes(texts.slice(k, at_once)), known))
                           for k in range(0, len(texts), at_once)])


def drop_low_quality(docs: DataFrame, model: FactorisationMachine, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, with all their columns."""
    at = docs.columns.index("text")

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(_score(model, batch.column(at), known) >= least))

    return docs.mapInArrow(passing, T.StructType(docs.schema.fields))


def held_out() -> F.Column:
    """True for the third of the ids that training never sees."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document, from labels outside the held-out third."""
    docs, labels = load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels")
    model = train(docs, labels.where(~held_out()))
    return quality_scores(docs, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
