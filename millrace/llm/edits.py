"""Token counts that follow edits without encoding whole texts again.

A text is cut into leaves at places where the tokenizer always starts a new
part: before a space that a visible character follows.  A segment tree over the
leaves keeps the characters and tokens below every node.  An edit finds its
leaves through the character sums, encodes those leaves alone and updates the
sums on their paths to the root.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.tokens import TextEncoder, shared_encoder

LEAF_CHARS = 120
#: A leaf that edits have made longer than this is cut anew, so that the next edit in it stays cheap.
LONGEST_LEAF = 8 * LEAF_CHARS
_CUT = re.compile(r" (?=\S)")


def leaves(text: str, size: int = LEAF_CHARS) -> list[str]:
    """``text`` in parts of at least ``size`` characters that encode independently."""
    out, start = [], 0
    while len(text) - start > size:
        cut = _CUT.search(text, start + size)
        if not cut:
            break
        out.append(text[start: cut.start()])
        start = cut.start()
    return [*out, text[start:]]


class TokenTree:
    """A text with its token count under edits.

    ``encoded`` counts the characters that edits have encoded so far.
    """

    def __init__(self, text: str, encoder: TextEncoder):
        self._encoder = encoder
        self.encoded = 0
        parts = leaves(text)
        self._build(parts, [self._count(part) for part in parts])

    def _build(self, parts: list[str], tokens: list[int]) -> None:
        """Sums over ``parts``, whose token counts are known."""
        self._leaves = parts
        self._size = 1 << (len(parts) - 1).bit_length()
        empty = [0] * (self._size - len(parts))
        self._chars = [0] * self._size + [len(part) for part in parts] + empty
        self._tokens = [0] * self._size + tokens + empty
        for node in range(self._size - 1, 0, -1):
            self._add_up(node)

    def _count(self, text: str) -> int:
        return len(self._encoder.encode(text)) // 4

    def _add_up(self, node: int) -> None:
        for sums in (self._chars, self._tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def _set(self, leaf: int, text: str) -> None:
        self._leaves[leaf] = text
        node = self._size + leaf
        self._chars[node], self._tokens[node] = len(text), self._count(text)
        self.encoded += len(text)
        while node := node // 2:
            self._add_up(node)

    def _find(self, at: int) -> tuple[int, int]:
        """Leaf that holds character ``at`` (the last one for the text's end), and where the leaf starts."""
        node, start = 1, 0
        at = min(at, max(0, self.chars - 1))
        while node < self._size:
            node *= 2
            if at - start >= self._chars[node]:
                start += self._chars[node]
                node += 1
        return min(node - self._size, len(self._leaves) - 1), start

    @property
    def chars(self) -> int:
        return self._chars[1]

    @property
    def tokens(self) -> int:
        return self._tokens[1]

    @property
    def text(self) -> str:
        return "".join(self._leaves)

    def replace(self, start: int, length: int, new: str) -> None:
        """Put ``new`` in place of ``length`` characters from ``start``; both are cut to the text."""
        start = min(max(0, start), self.chars)
        end = min(start + max(0, length), self.chars)
        first, begins = self._find(start)
        last, _ = self._find(end)
        # A leaf may start where it does because of its first two characters; if those change, so may the cut.
        while first and start < begins + 2:
            first -= 1
            begins -= len(self._leaves[first])
        old = "".join(self._leaves[first: last + 1])
        changed = old[:start - begins] + new + old[end - begins:]
        parts = leaves(changed) if len(changed) > LONGEST_LEAF else [changed]
        if len(parts) > 1:
            known = self._tokens[self._size: self._size + len(self._leaves)]
            self.encoded += len(changed)
            self._build(self._leaves[:first] + parts + self._leaves[last + 1:],
                        known[:first] + [self._count(part) for part in parts] + known[last + 1:])
            return
        self._set(first, changed)
        for leaf in range(first + 1, last + 1):
            self._set(leaf, "")


def counts_after_edits(docs: DataFrame, edits: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token counts of every row of ``docs`` (``doc_id``, ``text``) before and after its edits.

    ``edits`` has ``doc_id``, ``step``, ``start``, ``length`` and
    ``replacement``; a text's edits are applied in the order of ``step`` (ties
    by the other columns), each to the text that the earlier ones left.
    Positions count characters.  Returns ``doc_id``, ``n_edits``,
    ``tokens_before``, ``tokens_after``, ``chars_after`` and
    ``chars_encoded``, the characters that the edits encoded.

    Null texts are empty and null replacements delete.  Edits with a null
    position, or of ids that ``docs`` lacks, do nothing.  Rows that share an id
    get the same edits; other columns are ignored; an empty table gives no rows.
    """
    steps = (edits.where("doc_id is not null and start is not null and length is not null").groupBy("doc_id")
             .agg(F.sort_array(F.collect_list(F.struct(
                 "step", F.col("start").cast("long").alias("start"), F.col("length").cast("long").alias("length"),
                 F.coalesce("replacement", F.lit("")).alias("replacement")))).alias("steps")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer, plain=True)
        for batch in batches:
            rows = []
            for text, own in zip(batch.column(1), batch.column(2)):
                tree = TokenTree(text.as_py() or "", encoder)
                before = tree.tokens
                todo = own.as_py() or []
                for edit in todo:
                    tree.replace(edit["start"], edit["length"], edit["replacement"])
                rows.append((len(todo), before, tree.tokens, tree.chars, tree.encoded))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(c, pa.int64()) for c in zip(*rows))],
                    ["doc_id", "n_edits", "tokens_before", "tokens_after", "chars_after", "chars_encoded"])

    return (docs.select("doc_id", "text").join(steps, "doc_id", "left").select(
        F.col("doc_id").cast("long"), "text", "steps").mapInArrow(
        run, "doc_id long, n_edits long, tokens_before long, tokens_after long, chars_after long, chars_encoded long"))
