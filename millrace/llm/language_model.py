"""Log probabilities of whole texts under a language model trained on the corpus.

A text is a sequence of lower-case words and an end.  A public tokenizer gives
the subword ids of each word.  The probability of a word is a product of

* the probability of its leading subword id's class, from a causal
  self-attention model over the leading ids of the words before it, and
* the word's share of that class in the whole training corpus.  Each class
  keeps back a part for words that training never saw; these are spelled by a
  second attention model over the ids inside a word.

Both attention models learn from every training text and every distinct word:
partitions take steps on their own rows, and the weights are averaged between
rounds.  The corpus is counted in one aggregation.  A bounded list of the most frequent
words goes to every task; the counts of all other words stay distributed and
are joined to the texts that use them.
"""

from __future__ import annotations

import copy
import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.attention import Adam, AttentionModel, windows
from millrace.llm.text import lower_words, texts_as_bytes
from millrace.llm.tokens import TextEncoder, default_tokenizer, shared_encoder
from millrace.session import Scratch, materialise
from millrace.sources.inputs import load

#: Most words that are sent to every task with their counts.
MAX_FREQUENT = 200_000
#: Texts and words of the first fit, from which all partitions go on with the whole corpus.
FIRST_TEXTS = 1_500
FIRST_WORDS = 20_000
#: Step sizes of the rounds over the corpus; each round takes its own part of the texts or words.
ROUND_RATES = (0.003, 0.001)
#: Part of every word's count that is kept back for unseen words.
DISCOUNT = 0.6
#: Classes of subword ids; class 0 is the end of the text or the word.
CLASSES = 96
END = 0
_END_WORD = b""
_TOKENS_AT_ONCE = 60_000
_ROWS_AT_ONCE = 1_000
_WINDOWS_A_STEP = 32


def _word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all texts; the empty word counts the ends."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_pydict({"word": pa.array(held.keys(), pa.binary()),
                                              "n": pa.array(held.values(), pa.int64())})
            held.clear()
            return out

        for batch in batches:
            for text in texts_as_bytes(batch.column(0)):
                held.update(lower_words(text))
                held[_END_WORD] += 1
                if len(held) > 500_000:
                    yield flush()
        if held:
            yield flush()

    return (texts.select("text").mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _frequent_from(counts: DataFrame, most: int) -> float:
    """Smallest count such that at most ``most`` words reach it."""
    step = F.floor(8 * F.log2("n"))
    total = 0
    for row in sorted(counts.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("words")).collect(), reverse=True):
        total += row["words"]
        if total > most:
            return 2 ** ((row["step"] + 1) / 8)
    return 0.0


def _ids(encoder: TextEncoder, word: bytes) -> list[int]:
    return encoder.word_ids(word.decode())


def _subword_counts(words: DataFrame, tokenizer: str) -> pa.Table:
    """Per subword id: occurrences and words that it leads, and words that it stands inside."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer, plain=True)
        used, leads, inside = Counter(), Counter(), Counter()
        for batch in batches:
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                first, *rest = _ids(encoder, word)
                used[first] += n
                leads[first] += 1
                inside.update(rest)
        ids = list(leads | inside)
        yield pa.RecordBatch.from_pydict(
            {"id": pa.array(ids, pa.int64())}
            | {name: pa.array([c[k] for k in ids], pa.int64()) for name, c in
               (("used", used), ("leads", leads), ("inside", inside))})

    return (words.mapInArrow(count, "id long, used long, leads long, inside long").groupBy("id")
            .agg(*[F.sum(c).alias(c) for c in ("used", "leads", "inside")]).toArrow())


def _classes(counts: np.ndarray) -> np.ndarray:
    """Class of each id: the most frequent ids get one each, the others share the last."""
    out = np.full(len(counts), CLASSES - 1)
    out[np.argsort(-counts, kind="stable")[:CLASSES - 2]] = np.arange(1, CLASSES - 1)
    return out


@dataclass
class Lexicon:
    """Frequent words with their counts, and the statistics of subword ids.

    ``lead_class`` and ``inside_class`` map ids to classes.  ``class_size``
    holds the log10 occurrences of all words of a leading class and ``unseen``
    the log10 of what it keeps back.  ``lead_share`` and ``inside_share`` are
    the log10 shares of ids in their classes, for spelling.
    """

    words: list[bytes]
    counts: np.ndarray
    tokenizer: str
    subwords: pa.Table

    def __post_init__(self) -> None:
        encoder = shared_encoder(self.tokenizer, plain=True)
        used, leads, inside = (np.zeros(encoder.size()) for _ in range(3))
        at = self.subwords["id"].to_numpy()
        used[at], leads[at], inside[at] = (self.subwords[c].to_numpy() for c in ("used", "leads", "inside"))
        self.lead_class, self.inside_class = _classes(used), _classes(inside)

        def within(classes: np.ndarray, values: np.ndarray) -> np.ndarray:
            return np.bincount(classes, values, CLASSES)

        # Half an occurrence more for every class and id gives unseen ones a share as well.
        self.class_size = np.log10(within(self.lead_class, used) + 0.5)
        self.unseen = np.log10(DISCOUNT * within(self.lead_class, leads) + 0.5)
        self.lead_share = np.log10((leads + 0.5) / within(self.lead_class, leads + 0.5)[self.lead_class])
        self.inside_share = np.log10((inside + 0.5) / within(self.inside_class, inside + 0.5)[self.inside_class])
        self.word_class = self.lead_class[[_ids(encoder, word)[0] for word in self.words]] if self.words else np.zeros(0, int)


class WordNumbers(dict):
    """A frequent word's place in the lexicon; for any other word -1 less its leading class."""

    def __init__(self, lexicon: Lexicon, limit: int = 300_000):
        super().__init__(zip(lexicon.words, range(len(lexicon.words))))
        self._lexicon, self._most = lexicon, len(lexicon.words) + limit
        self._encoder = shared_encoder(lexicon.tokenizer, plain=True)

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self._most:
            self.clear()
            self.update(zip(self._lexicon.words, range(len(self._lexicon.words))))
        number = self[word] = -1 - int(self._lexicon.lead_class[_ids(self._encoder, word)[0]])
        return number

    def read(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of a text's words, and their leading classes followed by the end."""
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        classes = -1 - numbers
        usual = numbers >= 0
        classes[usual] = self._lexicon.word_class[numbers[usual]]
        return numbers, np.r_[classes, END]


def _sample(rows: DataFrame, size: int, total: int) -> pa.Array:
    """First column of about ``size`` of ``total`` rows, chosen by a hash of the row."""
    luck = F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 30)) / (1 << 30)
    some = rows.where(luck < min(1.0, size / max(1, total))).limit(2 * size).toArrow()
    return some.column(0).combine_chunks()


def _text_model(texts: pa.Array, lexicon: Lexicon) -> AttentionModel:
    numbers = WordNumbers(lexicon)
    classes = [numbers.read(lower_words(text))[1] for text in texts_as_bytes(texts)]
    model = AttentionModel(CLASSES)
    return model.fit(*windows(classes, END)[:2]) if classes else model


def _inside_classes(words: list[bytes], lexicon: Lexicon, encoder: TextEncoder) -> tuple[list[np.ndarray], list[float]]:
    """Per word: the classes of its ids after the first with an end, and the log10 shares of all its ids."""
    classes, shares = [], []
    for word in words:
        first, *rest = _ids(encoder, word)
        classes.append(np.r_[lexicon.inside_class[rest], END].astype(np.int64))
        shares.append(float(lexicon.lead_share[first] + lexicon.inside_share[rest].sum()))
    return classes, shares


def _spelling_model(words: pa.Array, lexicon: Lexicon) -> AttentionModel:
    classes, _ = _inside_classes(words.to_pylist(), lexicon, shared_encoder(lexicon.tokenizer, plain=True))
    model = AttentionModel(CLASSES)
    return model.fit(*windows(classes, END)[:2], epochs=1) if classes else model


def _fit_everywhere(model: AttentionModel, rows: DataFrame,
                    reader: Callable[[], Callable[[pa.Array], list[np.ndarray]]]) -> AttentionModel:
    """Go on fitting ``model`` with all ``rows``, each of which counts in one round.

    ``reader`` is called once a task and turns values of the first column into
    classes.  A partition returns its weights, whatever its size; their mean by
    the number of classes seen starts the next round.
    """
    turn = F.pmod(F.xxhash64(*rows.columns, F.lit("turn")), F.lit(len(ROUND_RATES)))
    for k, rate in enumerate(ROUND_RATES):
        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            read, own, seen = reader(), copy.deepcopy(model), 0
            adam, random = Adam(own), np.random.default_rng(k)
            for batch in batches:
                for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
                    classes = read(batch.column(0).slice(start, _ROWS_AT_ONCE))
                    # Windows of like length have few empty places between them.
                    classes.sort(key=len)
                    inputs, targets, place = windows(classes, END)
                    for at in random.permutation(np.arange(0, len(inputs), _WINDOWS_A_STEP)):
                        adam.step(inputs[at: at + _WINDOWS_A_STEP], targets[at: at + _WINDOWS_A_STEP], rate)
                    seen += len(place)
            if seen:
                flat = own.flat.astype(float)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * seen),
                                                  pa.array(np.full(len(flat), seen))], ["at", "total", "seen"])

        mean = (rows.where(turn == k).select(rows.columns[0]).mapInArrow(learn, "at long, total double, seen long")
                .groupBy("at").agg((F.sum("total") / F.sum("seen")).alias("mean")).toArrow().sort_by("at"))
        if mean.num_rows:
            model.flat = mean["mean"].to_numpy().astype(np.float32)
    return model


def _sums(model: AttentionModel, classes: list[np.ndarray]) -> np.ndarray:
    """Log10 probability of each sequence of classes."""
    inputs, targets, place = windows(classes, END)
    each = model.log10_probabilities(inputs, targets).ravel()[place]
    return np.add.reduceat(each.astype(float), np.cumsum([0, *map(len, classes[:-1])]))


def score_texts(docs: DataFrame, held_out: F.Column, tokenizer: str | None = None) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Rows for which ``held_out`` is not true train the model.  Returns
    ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known``
    (those that occur in training), ``train_tokens``, ``base_score`` (log10
    probability under add-one word frequencies) and ``score`` (log10
    probability under the attention model).  A null text is an empty one, the
    end alone.  Equal texts score alike; an empty table gives no rows.
    """
    spark = docs.sparkSession
    tokenizer = tokenizer or default_tokenizer()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = rows.where("not held_out")
    with Scratch(spark) as scratch:
        counts = scratch.write(_word_counts(training), "word-counts")
        sums = counts.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).first()
        train_tokens, distinct = int(sums["n"] or 0), sums["words"]
        ends = counts.where(F.octet_length("word") == 0).first()
        n_texts = ends["n"] if ends else 0
        words = counts.where(F.octet_length("word") > 0)
        least = _frequent_from(words, MAX_FREQUENT)
        frequent = words.where(F.col("n") >= least).orderBy("word").toArrow()
        rare = words.where(F.col("n") < least)
        lexicon = Lexicon(frequent["word"].to_pylist(), frequent["n"].to_numpy(), tokenizer,
                          _subword_counts(words, tokenizer))
        shared = spark.sparkContext.broadcast(lexicon)

        def text_reader() -> Callable[[pa.Array], list[np.ndarray]]:
            numbers = WordNumbers(shared.value)
            return lambda texts: [numbers.read(lower_words(text))[1] for text in texts_as_bytes(texts)]

        def word_reader() -> Callable[[pa.Array], list[np.ndarray]]:
            encoder = shared_encoder(tokenizer, plain=True)
            return lambda words: _inside_classes(words.to_pylist(), shared.value, encoder)[0]

        by_text, by_word = training.select("text", "doc_id"), words.select("word")
        text_model = _fit_everywhere(_text_model(_sample(by_text, FIRST_TEXTS, n_texts), lexicon), by_text, text_reader)
        spelling = _fit_everywhere(_spelling_model(_sample(by_word, FIRST_WORDS, distinct), lexicon), by_word,
                                   word_reader)

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lexicon, model = shared.value, text_model
            reader = WordNumbers(lexicon)
            for_base, for_score = np.log10(lexicon.counts + 1.0), np.log10(lexicon.counts - DISCOUNT)
            for batch in batches:
                texts = texts_as_bytes(batch.column(3))
                start = 0
                while start < len(texts):
                    classes, found, waiting, k = [], [], 0, start
                    while k < len(texts) and waiting < _TOKENS_AT_ONCE:
                        words = lower_words(texts[k])
                        numbers, own = reader.read(words)
                        usual = numbers[numbers >= 0]
                        found.append((len(words) + 1, len(usual) + (n_texts > 0),
                                      float(for_base[usual].sum()) + math.log10(n_texts + 1),
                                      float(for_score[usual].sum() - lexicon.class_size[own[:-1]].sum()),
                                      [words[i] for i in np.flatnonzero(numbers < 0).tolist()]))
                        classes.append(own)
                        waiting += len(own)
                        k += 1
                    n, known, base, shares, others = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [*(c.slice(start, k - start) for c in batch.columns[:3]), pa.array(n, pa.int64()),
                         pa.array(known, pa.int64()), pa.array(base, pa.float64()),
                         pa.array(_sums(model, classes) + shares), pa.array(others, pa.list_(pa.binary()))],
                        ["row_id", "doc_id", "held_out", "n_tokens", "known", "base", "score", "rare"])
                    start = k

        def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lexicon, model = shared.value, spelling
            encoder = shared_encoder(tokenizer, plain=True)
            for batch in batches:
                for start in range(0, batch.num_rows, 2_000):
                    some = batch.column(0).slice(start, 2_000)
                    words = some.to_pylist()
                    classes, shares = _inside_classes(words, lexicon, encoder)
                    unseen = lexicon.unseen[lexicon.lead_class[[_ids(encoder, word)[0] for word in words]]]
                    yield pa.RecordBatch.from_arrays([some, pa.array(_sums(model, classes) + shares + unseen)],
                                                     ["word", "value"])

        scored = scratch.write(
            rows.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "held_out", "text")
            .mapInArrow(score, "row_id long, doc_id long, held_out boolean, n_tokens long, known long, base double, "
                               "score double, rare array<binary>"), "scores")
        used = scored.select("row_id", F.explode("rare").alias("word"))
        unseen = (used.join(rare, "word", "left_anti").select("word").distinct()
                  .mapInArrow(spell, "word binary, value double").withColumn("n", F.lit(0).cast("long")))
        worth = rare.withColumn("value", F.log10(F.col("n") - DISCOUNT)).unionByName(unseen)
        others = used.join(worth, "word").groupBy("row_id").agg(
            F.sum((F.col("n") > 0).cast("long")).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_base"),
            F.sum("value").alias("more_score"))
        none = F.lit(0.0)
        return materialise(
            scored.drop("rare").join(others, "row_id", "left").select(
                "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
                F.lit(train_tokens).cast("long").alias("train_tokens"),
                (F.col("base") + F.coalesce("more_base", none)
                 - F.col("n_tokens") * math.log10(train_tokens + distinct + 1)).alias("base_score"),
                (F.col("score") + F.coalesce("more_score", none)).alias("score")), "text-scores")


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document, learnt from six of seven ids."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(load(spark, tables_dir, "documents"), held_out)
