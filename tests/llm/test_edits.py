"""Edited token trees keep exact counts and encode little."""

import numpy as np

from millrace.llm.edits import LONGEST_LEAF, TokenTree
from millrace.llm.tokens import TextEncoder, default_tokenizer


def test_many_insertions_in_one_place_encode_in_proportion():
    encoder = TextEncoder(default_tokenizer(), plain=True)
    random = np.random.default_rng(9)
    words = ["stone", "river", "lamp", "naïve", "don't", "42"]
    text = " ".join(random.choice(words, 3_000))
    tree, inserted = TokenTree(text, encoder), 0
    for k in range(800):
        # Invented typing: each edit adds a few words where the last one ended.
        new = " " + " ".join(random.choice(words, 5))
        at = 5_000 + inserted
        tree.replace(at, 0, new)
        text = text[:at] + new + text[at:]
        inserted += len(new)
        if k % 100 == 0:
            assert tree.tokens == len(encoder.encode(text)) // 4
    assert tree.text == text and tree.tokens == len(encoder.encode(text)) // 4
    assert tree.encoded < 800 * (LONGEST_LEAF + 100)


def test_random_edits_keep_exact_counts():
    encoder = TextEncoder(default_tokenizer(), plain=True)
    random = np.random.default_rng(10)
    text = " ".join(random.choice(["a", "bb", " ", "\n", "cc,", "x" * 50], 2_000))
    tree = TokenTree(text, encoder)
    for _ in range(300):
        start, length = int(random.integers(len(text) + 1)), int(random.integers(0, 400))
        new = "".join(random.choice([" ", "a", "bb ", "\n", "  ", "x" * 80], int(random.integers(0, 60))))
        tree.replace(start, length, new)
        text = text[:start] + new + text[start + length:]
        assert (tree.chars, tree.tokens) == (len(text), len(encoder.encode(text)) // 4)
    assert tree.text == text
