"""Token counts that follow edits: a segment tree of pre-tokens for each document."""

from __future__ import annotations

import base64
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level BPE vocabularies split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A pre-token's end depends on at most this many characters after it.
LOOKS_AHEAD = 2
#: Pre-tokens that a new tree puts in one leaf.
LEAF_PRE_TOKENS = 16
REMEMBERED_PRE_TOKENS = 500_000

#: Unicode's white space, which differs a little from Python's.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

EDITS = "array<struct<start:int,end:int,replacement:string>>"


@cache
def _splitter(last: int) -> re.Pattern:
    """`SPLIT` for Python's own regular expressions, with the categories written out up to character `last`."""
    kinds = {"L": "", "N": ""}
    for kind, run in groupby(map(chr, range(last + 1)), lambda c: unicodedata.category(c)[0]):
        if kind in kinds:
            members = list(run)
            kinds[kind] += re.escape(members[0]) + "-" + re.escape(members[-1])
    pattern = SPLIT.replace(r"[^\s\p{L}\p{N}]", f"[^{WHITE}{kinds['L']}{kinds['N']}]")
    pattern = pattern.replace(r"\p{L}", f"[{kinds['L']}]").replace(r"\p{N}", f"[{kinds['N']}]")
    return re.compile(pattern.replace(r"\s", f"[{WHITE}]").replace(r"\S", f"[^{WHITE}]"))


def splitter(text: str) -> re.Pattern:
    """The pattern that finds the pre-tokens of `text`; the one for characters of 16 bits is much faster."""
    wide = len(text.encode("utf-16-le", "surrogatepass")) > 2 * len(text)
    return _splitter(sys.maxunicode if wide else 0xFFFF)


class TokenCounter(dict):
    """Tokens of each pre-token under a vocabulary of byte ranks (lines of base64 bytes and rank)."""

    def __init__(self, ranks: bytes):
        super().__init__()
        merges = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})

    def __missing__(self, pre_token: str) -> int:
        if len(self) > REMEMBERED_PRE_TOKENS:
            self.clear()
        count = self[pre_token] = len(self.encoding.encode_ordinary(pre_token))
        return count


@cache
def token_counter(ranks: bytes) -> TokenCounter:
    return TokenCounter(ranks)


def _leaf_sums(pre_tokens: list[str], size: int, counter: TokenCounter) -> tuple[np.ndarray, np.ndarray]:
    """Characters and tokens of each `size` pre-tokens in a row."""
    if not pre_tokens:
        return np.zeros(0, np.int32), np.zeros(0, np.int32)
    firsts = np.arange(0, len(pre_tokens), size)
    chars, tokens = (
        np.add.reduceat(np.fromiter(each, np.int32, len(pre_tokens)), firsts)
        for each in (map(len, pre_tokens), map(counter.__getitem__, pre_tokens))
    )
    return chars, tokens


def _summed(leaf_sums: np.ndarray) -> np.ndarray:
    """The nodes of a tree over these leaves, filled up with empty ones to a power of two."""
    leaves = 1 << max(0, len(leaf_sums) - 1).bit_length()
    nodes = np.zeros(2 * leaves, np.int32)
    nodes[leaves : leaves + len(leaf_sums)] = leaf_sums
    level = leaves
    while level > 1:
        nodes[level // 2 : level] = nodes[level : 2 * level].reshape(-1, 2).sum(1)
        level //= 2
    return nodes


class TokenTree:
    """Characters and tokens of a text: node 1 holds the sums of all, node i those of nodes 2i and 2i + 1.

    The leaves are the second half. Each stands for a run of whole pre-tokens, possibly none.
    """

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens = chars, tokens
        self.leaves = len(chars) // 2
        self.pattern: re.Pattern | None = None  # finds the pre-tokens; chosen at the first edit

    @classmethod
    def of_text(cls, text: str, counter: TokenCounter) -> TokenTree:
        return cls(*map(_summed, _leaf_sums(splitter(text).findall(text), LEAF_PRE_TOKENS, counter)))

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds character `place`, or else the last, and where that leaf starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if place >= start + self.chars[node]:
                start += int(self.chars[node])
                node += 1
        return node - self.leaves, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        """Set a leaf and add the difference to every sum above it."""
        node = leaf + self.leaves
        more_chars, more_tokens = chars - self.chars[node], tokens - self.tokens[node]
        while node and (more_chars or more_tokens):
            self.chars[node] += more_chars
            self.tokens[node] += more_tokens
            node //= 2

    def edit(self, text: str, start: int, end: int, replacement: str, counter: TokenCounter) -> tuple[str, int]:
        """Replace text[start:end]; return the new text and how many of its characters were encoded again.

        Pre-tokens are found anew from the leaf where the edit may first be felt, until one ends where a later
        leaf starts: from there on, both texts split alike. The leaves between share what was found. If that
        is too much for them, the tree gets new leaves, which takes sums of the old ones but no encoding.
        """
        start = min(max(start, 0), len(text))
        end = min(max(end, start), len(text))
        new = text[:start] + replacement + text[end:]
        longer = len(new) - len(text)
        first, begin = self.leaf_at(max(0, start - LOOKS_AHEAD))
        last, stop = self.leaves, len(text)
        if self.pattern is None or splitter(replacement) is not _splitter(0xFFFF):
            self.pattern = splitter(new)
        pre_tokens = []
        reached = begin
        for found in self.pattern.finditer(new, begin):
            pre_tokens.append(found.group())
            reached = found.end()
            if reached - longer >= end and reached < len(new):
                leaf, leaf_start = self.leaf_at(reached - longer)
                if leaf_start == reached - longer and leaf > first:
                    last, stop = leaf, leaf_start
                    break
        size = max(LEAF_PRE_TOKENS, -(-len(pre_tokens) // (last - first)))
        if size <= 2 * LEAF_PRE_TOKENS:
            chars, tokens = _leaf_sums(pre_tokens, size, counter)
            for i in range(last - first):
                self.put(first + i, *((chars[i], tokens[i]) if i < len(chars) else (0, 0)))
        else:
            old, fresh = (self.chars, self.tokens), _leaf_sums(pre_tokens, LEAF_PRE_TOKENS, counter)
            before, after = slice(self.leaves, self.leaves + first), slice(self.leaves + last, None)
            filled = [np.concatenate([nodes[before], sums, nodes[after]]) for nodes, sums in zip(old, fresh, strict=True)]
            self.chars, self.tokens = (_summed(sums[filled[0] > 0]) for sums in filled)
            self.leaves = len(self.chars) // 2
        return new, reached - begin


def build_trees(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Return (doc_id, text, chars, tokens) for each row of `docs` (doc_id, text): the text and its tree.

    `tokens[1]` is the document's token count under the vocabulary `ranks`. Null texts are empty and count 0.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(ranks)
        for batch in batches:
            trees = [TokenTree.of_text(t or "", counter) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "text": batch.column("text"),
                    "chars": pa.array([t.chars for t in trees], pa.list_(pa.int32())),
                    "tokens": pa.array([t.tokens for t in trees], pa.list_(pa.int32())),
                }
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(build, f"doc_id {kind}, text string, chars array<int>, tokens array<int>")


def apply_edits(trees: DataFrame, ranks: bytes) -> DataFrame:
    """Apply each row's `edits` (start, end, replacement), in order, to its text and tree.

    `trees` has the columns of `build_trees` and `edits`. Places are code points of the text as the edits before
    have left it; places outside it move to its nearest end, and a null replacement deletes. Returns the tree
    columns, with `tokens_before`, `tokens_after` and `encoded_chars`, the characters encoded again.
    A row without edits is returned as it is.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(ranks)
        for batch in batches:
            rows = []
            nodes = [batch.column(c) for c in ("chars", "tokens")]
            for i, (text, edits) in enumerate(zip(batch.column("text").to_pylist(), batch.column("edits").to_pylist(), strict=True)):
                tree = TokenTree(*[np.array(n[i].values) for n in nodes])
                before, encoded = int(tree.tokens[1]), 0
                for e in edits or []:
                    text, again = tree.edit(text or "", e["start"], e["end"], e["replacement"] or "", counter)
                    encoded += again
                rows.append((text, tree.chars, tree.tokens, before, int(tree.tokens[1]), encoded))
            columns = zip(*rows, strict=True) if rows else [[]] * len(EDITED)
            made = {n: pa.array(list(c), kind) for (n, kind), c in zip(EDITED.items(), columns, strict=True)}
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **made})

    kind = trees.schema["doc_id"].dataType.simpleString()
    kept = trees.select("doc_id", "text", "chars", "tokens", F.col("edits").cast(EDITS).alias("edits"))
    return kept.mapInArrow(
        apply,
        f"doc_id {kind}, text string, chars array<int>, tokens array<int>, "
        "tokens_before long, tokens_after long, encoded_chars long",
    )


EDITED = {
    "text": pa.string(),
    "chars": pa.list_(pa.int32()),
    "tokens": pa.list_(pa.int32()),
    "tokens_before": pa.int64(),
    "tokens_after": pa.int64(),
    "encoded_chars": pa.int64(),
}
