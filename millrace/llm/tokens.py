"""Token ids of whole texts with a public byte-level BPE tokenizer.

The tokenizer's split rule always cuts before a space that a visible character
follows, and encodes the parts independently.  A text's ids are therefore the
ids of its space-led words in order, and each distinct word needs encoding
once per worker rather than once per occurrence.

Where the vocabulary also lies beside the tokenizer as a file of ranks, words
are encoded from the ranks.  The ids are the same and come about four times as
fast, since no offsets are tracked.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import cache

import tiktoken
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
_NOT_BEFORE_WORD = re.compile(r" (?=\s|$)")
#: How the vocabulary's tokenizer splits a text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    """Path of the byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _ranked(path: str) -> tiktoken.Encoding | None:
    """The encoding of the rank file beside the tokenizer at ``path``, if there is one."""
    ranks = os.path.splitext(path)[0] + ".tiktoken"
    if not os.path.exists(ranks):
        return None
    with open(ranks, "rb") as lines:
        known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=_SPLIT, mergeable_ranks=known, special_tokens={})


class TextEncoder(dict):
    """Maps a word to the ids of the word led by a space; remembers up to ``limit`` words.

    ``path`` is read on the machine that encodes.  Ids come as bytes of
    little-endian unsigned 32-bit numbers.  With ``plain`` the strings of
    special tokens count as ordinary text.
    """

    def __init__(self, path: str, limit: int = 500_000, plain: bool = False):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = plain
        self._ranked = _ranked(path)
        self._special = [] if plain else [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._limit = limit

    def size(self) -> int:
        """One more than the largest id."""
        return self._tokenizer.get_vocab_size()

    def direct(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def word_ids(self, word: str) -> list[int]:
        """Ids of ``word`` led by a space."""
        if self._ranked is None or any(token in word for token in self._special):
            return self._tokenizer.encode(" " + word, add_special_tokens=False).ids
        return self._ranked.encode_ordinary(" " + word)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self._limit:
            self.clear()
        ids = self[word] = array("I", self.word_ids(word)).tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text."""
        if _NOT_BEFORE_WORD.search(text):
            return self.direct(text)
        first, *words = text.split(" ")
        return self.direct(first) + b"".join(map(self.__getitem__, words))


@cache
def shared_encoder(path: str | None = None, plain: bool = False) -> TextEncoder:
    """One encoder per worker process, so that later tasks know the words of earlier ones."""
    return TextEncoder(path or default_tokenizer(), plain=plain)
