"""Licence notices in documents, found by a trained paragraph classifier.

Lines without a blank one between them form a paragraph, so wrapped notices
stay whole.  Long paragraphs are read in overlapping windows.  A sparse logistic
regression over hashed one- and two-word runs of the notices gives every window a probability
for each licence family, and for licences outside them; a window may name
several.  It learns from the notices below, set into windows of the corpus, and
from windows of the corpus as they are.  A temperature fitted to examples that
training did not use calibrates the probabilities.

A predicted family counts only if the window also holds most of one of the
family's notices and, word for word, one of its names that is not negated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.text import WordHashes, mix, texts_as_bytes
from millrace.sources.inputs import load

#: How works name their licence: short notices and the opening words of full texts.
NOTICES = {
    "AGPL": ["under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
             "licensed under the GNU Affero General Public License, version 3", "released under the AGPL v3"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "released under the terms of the Apache 2.0 license", "distributed under the Apache License 2.0"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
            "released under the BSD license", "licensed under the 3-clause BSD License"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0"],
    "CC-BY": ["licensed under a Creative Commons Attribution 4.0 International License", "Licensed under CC BY 4.0"],
    "CC-BY-NC": ["licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
                 "Licensed under CC BY-NC 4.0"],
    "CC-BY-NC-SA": ["licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
                    "Licensed under CC BY-NC-SA 4.0"],
    "CC-BY-ND": ["licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
                 "Licensed under CC BY-ND 4.0"],
    "CC-BY-SA": ["licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
                 "Licensed under CC BY-SA 4.0"],
    "CC0": ["dedicated to the public domain under CC0 1.0 Universal", "released under CC0 1.0"],
    "EPL-2.0": ["made available under the terms of the Eclipse Public License 2.0",
                "licensed under the Eclipse Public License, version 2.0"],
    "GPL": ["under the terms of the GNU General Public License as published by the Free Software Foundation",
            "licensed under the GNU General Public License, version 3", "released under the GPL v3"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted", "released under the ISC License"],
    "LGPL": ["under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
             "under the terms of the GNU Lesser General Public License",
             "licensed under the GNU Lesser General Public License, version 3", "released under the LGPL v3"],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "Released under the MIT License", "licensed under the terms of the MIT license"],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0",
                "licensed under the Mozilla Public License, version 2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
}
#: Names of which a notice must hold one word for word.
NAMES = {
    "AGPL": ["GNU Affero General Public License", "AGPL"],
    "Apache-2.0": ["Apache License", "Apache 2.0"],
    "BSD": ["BSD License", "Redistribution and use in source and binary forms"],
    "BSL-1.0": ["Boost Software License"],
    "CC-BY": ["Creative Commons Attribution", "CC BY"],
    "CC-BY-NC": ["Creative Commons Attribution-NonCommercial", "CC BY-NC"],
    "CC-BY-NC-SA": ["Creative Commons Attribution-NonCommercial-ShareAlike", "CC BY-NC-SA"],
    "CC-BY-ND": ["Creative Commons Attribution-NoDerivatives", "CC BY-ND"],
    "CC-BY-SA": ["Creative Commons Attribution-ShareAlike", "CC BY-SA"],
    "CC0": ["CC0"],
    "EPL-2.0": ["Eclipse Public License"],
    "GPL": ["GNU General Public License", "GPL"],
    "ISC": ["ISC License", "distribute this software for any purpose with or without fee"],
    "LGPL": ["GNU Lesser General Public License", "LGPL"],
    "MIT": ["MIT License", "to any person obtaining a copy of this software"],
    "MPL-2.0": ["Mozilla Public License"],
    "Unlicense": ["free and unencumbered software"],
}
#: Notices of licences outside the families.
OTHER_LICENCES = ["Licensed under the Open Software License version 3.0", "licensed under the Academic Free License",
                  "This font is licensed under the SIL Open Font License, Version 1.1",
                  "Licensed under the European Union Public Licence", "released under the Microsoft Public License",
                  "distributed under the terms of the Common Development and Distribution License",
                  "made available under the Python Software Foundation License", "released under the Zope Public License",
                  "released under the terms of the Q Public License 1.0", "licensed under the terms of the PostgreSQL license",
                  "subject to the terms of the Open Data Commons Open Database License"]
#: Sentences on rights that name no licence.
NO_LICENCE = ["All rights reserved", "The driver must carry a valid license at all times",
              "under the terms of the agreement, version 2.0", "published by the foundation in the public interest",
              "the software is used under separate terms", "Permission is hereby refused",
              "free of charge for any person", "a general public meeting was held", "released under pressure"]
FAMILIES = list(NOTICES)
#: Words that negate a name up to eight words later ("isn" is what the apostrophe leaves), and words that end their reach.
NEGATIONS = {b"not", b"never", b"neither", b"nor", b"longer", b"isn", b"aren"}
TURNS = {b".", b"but", b"except", b"instead", b"rather"}
_REACH = 8
#: Texts that train the classifier, and windows taken from each, wherever they stand in it.
TRAINING_TEXTS = 400
TRAINING_WINDOWS = 4
LEAST_PROBABILITY = 0.5
LEAST_NOTICE = 0.75
#: A window has two steps, so every notice of up to a step's words lies in one window as a whole.
STEP = 32

_HEADS = len(FAMILIES) + 1  # the last one stands for licences outside the families
_MARKS = bytes.maketrans(b",;:()[]\"'#*/<>", b" " * 14)
_BLANK_LINES = re.compile(rb"\n\s*\n")


def _paragraphs(text: bytes) -> list[list[bytes]]:
    """Lower-case words of each paragraph; a full stop at the end of a word is one of its own."""
    plain = text.lower().translate(_MARKS) + b"\n"
    plain = plain.replace(b". ", b" . ").replace(b".\n", b" .\n").replace(b".\r", b" .\r")
    return [words for words in map(bytes.split, _BLANK_LINES.split(plain)) if words]


def _words(notice: str) -> list[bytes]:
    return [word for words in _paragraphs(notice.encode()) for word in words]


def _hashes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, and of each word with the next."""
    one = words.view(np.uint64)
    return one, mix(one[:-1] * np.uint64(31) + one[1:])


def _bounds(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and paragraph of every window over consecutive paragraphs of ``sizes`` words."""
    count = np.maximum(1, -(-sizes // STEP) - 1)
    paragraph = np.repeat(np.arange(len(sizes)), count)
    last = np.cumsum(sizes)
    start = (last - sizes)[paragraph] + STEP * (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count))
    return start, np.minimum(start + 2 * STEP, last[paragraph]), paragraph


def _chance(score: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(score / 2)


class Runs:
    """The one- and two-word runs that have weights, by number."""

    def __init__(self, hashes: np.ndarray):
        self._hashes = np.unique(hashes)
        self._maybe = np.zeros(1 << 16, bool)
        self._maybe[self._hashes & np.uint64(0xFFFF)] = True

    def __len__(self) -> int:
        return len(self._hashes)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each hash; -1 for runs without weights."""
        out = np.full(len(hashes), -1)
        some = np.flatnonzero(self._maybe[hashes & np.uint64(0xFFFF)])
        at = np.minimum(np.searchsorted(self._hashes, hashes[some]), len(self) - 1)
        out[some] = np.where(self._hashes[at] == hashes[some], at, -1)
        return out


@dataclass
class LicenceModel:
    """Weights per run and head with a last row of zeros for all other runs, an offset per head, and the temperature."""

    runs: Runs
    weight: np.ndarray
    offset: np.ndarray
    temperature: float = 1.0

    def probabilities(self, runs: np.ndarray) -> np.ndarray:
        """A probability for each of ``FAMILIES`` and for other licences, from a window's distinct runs."""
        return _chance((self.weight[runs].sum(0) + self.offset) / self.temperature)


def training_windows(texts: list[bytes], seed: int = 3) -> list[list[bytes]]:
    """A few windows of each text, from anywhere in it; those that speak of licences are left to the notices."""
    random, out = np.random.default_rng(seed), []
    names = [b" ".join(_words(name)) for known in NAMES.values() for name in known]
    for text in texts:
        paragraphs = _paragraphs(text)
        if paragraphs:
            words = [word for paragraph in paragraphs for word in paragraph]
            start, end, _ = _bounds(np.array([len(p) for p in paragraphs]))
            for k in random.permutation(len(start))[:TRAINING_WINDOWS].tolist():
                window = words[start[k]: end[k]]
                if not any(name in b" ".join(window) for name in [b"licen", *names]):
                    out.append(window)
    return out


def _renamed(notice: list[bytes], names: list[list[bytes]], other: list[bytes]) -> list[bytes] | None:
    """A notice of a made-up licence: ``other`` replaces the name, up to the words that many licences share."""
    for name in names:
        own = [word for word in name if word not in (b"license", b"public", b"general")]
        for at in range(len(notice) if b"license" in name else 0):
            if notice[at: at + len(name)] == name:
                return notice[:at] + other + name[len(own):] + notice[at + len(name):]
    return None


def train(plain: list[list[bytes]], seed: int = 3, rounds: int = 150) -> LicenceModel:
    """Fit the classifier to the notices and to the windows ``plain``, which name no licence."""
    random, known = np.random.default_rng(seed), WordHashes()
    plain = plain or [[b"."]]
    # Each example has the numbers of its heads.
    examples = [((), words) for words in plain] + [((), _words(t)) for t in NO_LICENCE for _ in range(10)]
    for head, notices in enumerate([*NOTICES.values(), OTHER_LICENCES]):
        for notice in map(_words, notices):
            for k in range(24):
                around = plain[random.integers(len(plain))] if k % 3 else []
                cut = int(random.integers(len(around) + 1))
                room = 2 * STEP - len(notice)
                examples.append(((head,), around[max(0, cut - room // 2): cut] + notice + around[cut: cut + room // 2]))
            for other in range(len(FAMILIES)):
                if head not in (other, len(FAMILIES)):
                    second = NOTICES[FAMILIES[other]][random.integers(len(NOTICES[FAMILIES[other]]))]
                    examples.append(((head, other), notice + [b"or"] + _words(second)))
    for family, notices in NOTICES.items():
        names = [_words(name) for name in NAMES[family]]
        for notice in map(_words, notices):
            for k in range(12):
                around = plain[random.integers(len(plain))]
                renamed = _renamed(notice, names, around[:1 + k % 2])
                if renamed:
                    examples.append(((len(FAMILIES),), renamed + around[2: 2 + 8 * (k % 4)]))
    label = np.array([[k in heads for k in range(_HEADS)] for heads, _ in examples], float)
    # 0 for windows of the corpus, then the single heads, all examples with two, and the sentences without a licence.
    kind = np.array([2 + _HEADS if not h else 1 + h[0] if len(h) == 1 else 1 + _HEADS for h, _ in examples])
    kind[:len(plain)] = 0
    learn = random.random(len(label)) < 0.8
    # Only runs that stand in a notice have weights, so the words around one cannot hide it.
    told = [n for notices in [*NOTICES.values(), OTHER_LICENCES, NO_LICENCE] for n in notices]
    runs = Runs(np.concatenate([h for n in told for h in _hashes(known.of(_words(n)))]))
    index = [np.unique(runs.of(np.concatenate(_hashes(known.of(words))))) for _, words in examples]
    rows = np.flatnonzero(learn)
    column = np.concatenate([index[k] for k in rows])
    owner = np.repeat(np.arange(len(rows)), [len(index[k]) for k in rows])
    truth = label[rows]
    column[column < 0] = len(runs)
    # Rare and frequent families weigh the same, plain windows as much as all families.
    balance = np.where(kind[rows] > 0, 1, _HEADS) / np.bincount(kind[rows])[kind[rows]]
    weight, offset = np.zeros((len(runs) + 1, _HEADS)), np.zeros(_HEADS)
    speed = np.full_like(weight, 1e-6)
    for _ in range(rounds):
        score = np.stack([np.bincount(owner, weight[column, k], len(rows)) for k in range(_HEADS)], 1) + offset
        error = (_chance(score) - truth) * balance[:, None]
        slope = np.stack([np.bincount(column, error[owner, k], len(weight)) for k in range(_HEADS)], 1)
        speed += slope ** 2
        weight -= 0.3 * slope / np.sqrt(speed)
        weight = np.sign(weight) * np.maximum(0, np.abs(weight) - 1e-3)  # keeps the weights sparse
        weight[-1] = 0
        offset -= 0.3 * error.sum(0) / _HEADS
    model = LicenceModel(runs, weight, offset)
    held = np.flatnonzero(~learn)

    def loss(temperature: float) -> float:
        model.temperature = temperature
        chance = np.array([model.probabilities(index[k]) for k in held])
        return -np.log(np.where(label[held] > 0, chance, 1 - chance) + 1e-12).mean()

    model.temperature = min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0, 5.0), key=loss)
    return model


def _named_at(words: list[bytes], name: list[bytes]) -> int | None:
    """Where ``name`` first stands in ``words`` without a negation before it."""
    for at in range(len(words) - len(name) + 1):
        if words[at] == name[0] and words[at: at + len(name)] == name:
            for before in reversed(words[max(0, at - _REACH): at]):
                if before in NEGATIONS:
                    break
                if before in TURNS:
                    return at
            else:
                return at
    return None


def _runs(words: list[bytes]) -> set:
    words = [word for word in words if word != b"."]
    return {*words, *zip(words, words[1:])}


class LicenceScanner:
    """Finds licence families in the paragraphs of a text."""

    def __init__(self, model: LicenceModel):
        self._model, self._known = model, WordHashes()
        self._notices = {family: [_runs(_words(n)) for n in notices] for family, notices in NOTICES.items()}
        self._names = {family: [_words(n) for n in names] for family, names in NAMES.items()}
        # The most that a run can add to any score, and the score from which a head predicts.
        self._gain = model.weight.clip(0).max(1)
        self._needed = model.temperature * np.log(LEAST_PROBABILITY / (1 - LEAST_PROBABILITY)) - model.offset.max()

    def _confirmed(self, family: str, words: list[bytes]) -> int | None:
        """Where the window names ``family``, if it also holds most of a notice."""
        places = [at for name in self._names[family] if (at := _named_at(words, name)) is not None]
        runs = _runs(words)
        if places and max(len(notice & runs) / len(notice) for notice in self._notices[family]) >= LEAST_NOTICE:
            return min(places)
        return None

    def scan(self, text: bytes) -> tuple[list[str], int]:
        """Confirmed families in order of first appearance, and how many paragraphs only look like a notice."""
        paragraphs = _paragraphs(text)
        if not paragraphs:
            return [], 0
        words = [word for paragraph in paragraphs for word in paragraph]
        one, two = map(self._model.runs.of, _hashes(self._known.of(words)))
        start, end, paragraph = _bounds(np.array([len(p) for p in paragraphs]))
        gain = np.cumsum(np.r_[0, self._gain[one] + np.r_[self._gain[two], 0]])
        first: dict[str, int] = {}
        predicted, confirmed = set(), set()
        for k in np.flatnonzero(gain[end] - gain[start] >= self._needed - 1e-6).tolist():
            low, high = int(start[k]), int(end[k])
            chance = self._model.probabilities(np.unique(np.r_[one[low:high], two[low:high - 1]]))
            heads = np.flatnonzero(chance >= LEAST_PROBABILITY).tolist()
            if heads:
                predicted.add(int(paragraph[k]))
            for head in heads:
                at = self._confirmed(FAMILIES[head], words[low:high]) if head < len(FAMILIES) else None
                if at is not None:
                    confirmed.add(int(paragraph[k]))
                    first[FAMILIES[head]] = min(first.get(FAMILIES[head], low + at), low + at)
        return sorted(first, key=first.__getitem__), len(predicted - confirmed)


def licence_scan(docs: DataFrame) -> DataFrame:
    """Licences named in every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id``, ``licences`` (families in order of appearance; empty
    if none) and ``unconfirmed`` (paragraphs that look like a notice but name
    no known family, or only deny one).  Null and empty texts name none; equal
    texts give equal results; an empty table gives no rows.  The classifier
    learns from ``TRAINING_TEXTS`` texts, chosen by a hash; all texts are
    scanned as a whole.
    """
    total = docs.count()
    luck = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30))
    some = (docs.select("text", luck.alias("luck")).where(F.col("luck") < (1 << 30) * min(1.0, 2 * TRAINING_TEXTS / max(1, total)))
            .orderBy("luck", "text").limit(TRAINING_TEXTS).select("text").toArrow())
    model = train(training_windows(texts_as_bytes(some["text"].combine_chunks())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenceScanner(model)
        for batch in batches:
            if batch.num_rows:
                found, unconfirmed = zip(*map(scanner.scan, texts_as_bytes(batch.column(1))))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(found, pa.list_(pa.string())), pa.array(unconfirmed, pa.int64())],
                    ["doc_id", "licences", "unconfirmed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, licences array<string>, unconfirmed long")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence families that each document names."""
    return licence_scan(load(spark, tables_dir, "documents"))
