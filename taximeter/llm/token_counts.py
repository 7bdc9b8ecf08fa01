"""Token counts that follow edits without encoding the whole text again.

A text is split into pre-tokens, which a byte-level BPE never merges across, so
its count is the sum of theirs. For each document a tree is kept: its leaves
are runs of pre-tokens with their characters and tokens, and every node above
has the sums of its two children. An edit finds its leaf by descending the
sums of characters; only the leaves it touches, with a few characters on either
side, are split and encoded again, further ones while the split has not come
back to an old boundary, and only the sums above them change.

Trees are kept as two arrays per document (characters and tokens of each leaf),
from which the sums are rebuilt by additions alone. Null and empty texts have
no leaves and no tokens. Edits are applied one after another; an edit that
reaches beyond the text ends at its end, and a null edit changes nothing.
"""

from __future__ import annotations

import base64
from bisect import bisect_right
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taximeter.llm.tables import unused

LEAF = 64  # pre-tokens
CONTEXT = 8  # characters; where a pre-token ends depends on at most three after it
# The split of the byte-level vocabularies: contractions, words, numbers, signs and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORDS_KEPT = 300_000


class Sizes(dict):
    """Tokens of each pre-token, encoded when first asked for."""

    def __init__(self, ranks: bytes):
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines())
        table = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.split = regex.compile(PATTERN)

    def __missing__(self, token: str) -> int:
        if len(self) > WORDS_KEPT:
            self.clear()
        self[token] = size = len(self.encoding.encode_ordinary(token))
        return size

    def leaves(self, text: str) -> tuple[list[int], list[int]]:
        """Characters and tokens of each leaf of a text."""
        return self.leaves_of(self.split.findall(text))

    def leaves_of(self, tokens: list[str]) -> tuple[list[int], list[int]]:
        sizes = list(map(self.__getitem__, tokens))
        at = range(0, len(tokens), LEAF)
        return [len("".join(tokens[i : i + LEAF])) for i in at], [sum(sizes[i : i + LEAF]) for i in at]


@lru_cache(maxsize=2)
def sizes_of(ranks: bytes) -> Sizes:
    return Sizes(ranks)


class Tree:
    """Sums of characters and tokens over the leaves of one text."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.rebuild(chars, tokens)

    def rebuild(self, chars: list[int], tokens: list[int]) -> None:
        self.width = 1 << max(0, len(chars) - 1).bit_length()
        self.count = len(chars)
        self.chars, self.tokens = ([0] * self.width + x + [0] * (self.width - len(x)) for x in (chars, tokens))
        for node in range(self.width - 1, 0, -1):
            self.add_up(node)

    def add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def leaf_at(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if char - start >= self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - self.width, start

    def leaves(self) -> tuple[list[int], list[int]]:
        used = slice(self.width, self.width + self.count)
        return self.chars[used], self.tokens[used]

    def replace(self, first: int, last: int, chars: list[int], tokens: list[int]) -> None:
        """Put new leaves in the place of ``first`` to ``last``, both included."""
        if len(chars) != last - first + 1:
            own_chars, own_tokens = self.leaves()
            self.rebuild(own_chars[:first] + chars + own_chars[last + 1 :], own_tokens[:first] + tokens + own_tokens[last + 1 :])
            return
        nodes = set()
        for i, (c, t) in enumerate(zip(chars, tokens), self.width + first):
            self.chars[i], self.tokens[i] = c, t
            nodes.add(i // 2)
        while nodes - {0}:
            for node in nodes:
                self.add_up(node)
            nodes = {n // 2 for n in nodes if n > 1}


def apply_edit(text: str, tree: Tree, sizes: Sizes, start: int, end: int, new: str) -> tuple[str, int]:
    """Edit a text and its tree; returns the text and how many characters were split again."""
    start = min(max(start, 0), len(text))
    end = min(max(end, start), len(text))
    edited = text[:start] + new + text[end:]
    if not tree.count:
        tree.rebuild(*sizes.leaves(edited))
        return edited, len(edited)
    first, at = tree.leaf_at(start)
    last, last_at = tree.leaf_at(max(start, end - 1))
    stop = last_at + tree.chars[tree.width + last]
    while first and start - at < CONTEXT:  # a token before the edit may grow into it
        first -= 1
        at -= tree.chars[tree.width + first]
    grown = len(edited) - len(text)
    while True:
        region = edited[at : stop + grown + CONTEXT] if last + 1 < tree.count else edited[at:]
        tokens, ends, place = sizes.split.findall(region), [], 0
        for token in tokens:
            place += len(token)
            ends.append(place)
        kept = bisect_right(ends, stop + grown - at)
        # After a boundary that both splits have, they are the same.
        if stop + grown == at or (kept and ends[kept - 1] == stop + grown - at):
            break
        last += 1
        stop += tree.chars[tree.width + last]
    tree.replace(first, last, *sizes.leaves_of(tokens[:kept]))
    return edited, len(region)


TREE = T.StructType(
    [T.StructField("leaf_chars", T.ArrayType(T.IntegerType())), T.StructField("leaf_tokens", T.ArrayType(T.IntegerType()))]
)


def with_trees(rows: DataFrame, ranks_file: str, text: str = "text") -> DataFrame:
    """Add each text's tree (``leaf_chars``, ``leaf_tokens``) and its ``n_tokens``; columns of these names are replaced."""
    ranks = _read(ranks_file)

    @F.pandas_udf(TREE)
    def leaves(texts: pd.Series) -> pd.DataFrame:
        sizes = sizes_of(ranks)
        return pd.DataFrame([sizes.leaves(t or "") for t in texts], columns=TREE.names)

    total = F.aggregate("leaf_tokens", F.lit(0).cast("long"), lambda n, x: n + x)
    kept = [c for c in rows.columns if c not in {*TREE.names, "n_tokens"}]
    (tree,) = unused(rows, "_tree")
    return rows.withColumn(tree, leaves(text)).select(*kept, f"{tree}.*").withColumn("n_tokens", total)


EDITED = T.StructType([T.StructField("text", T.StringType()), *TREE.fields, T.StructField("n_tokens", T.LongType()), T.StructField("n_resplit", T.LongType())])


def apply_edits(rows: DataFrame, edits: str, ranks_file: str, text: str = "text") -> DataFrame:
    """Apply each row's edits to its text, tree and ``n_tokens``.

    ``edits`` is an array of structs (``start``, ``end``, ``new``): the
    characters from ``start`` to before ``end`` are replaced by ``new``.
    ``n_resplit`` says how many characters had to be split again.
    """
    ranks = _read(ranks_file)

    @F.pandas_udf(EDITED)
    def edited(texts: pd.Series, chars: pd.Series, tokens: pd.Series, changes: pd.Series) -> pd.DataFrame:
        sizes, out = sizes_of(ranks), []
        for own, c, t, todo in zip(texts, chars, tokens, changes):
            own, tree, seen = own or "", Tree(list(map(int, c)), list(map(int, t))), 0
            for x in () if todo is None else todo:
                if x is not None:
                    own, n = apply_edit(own, tree, sizes, x["start"] or 0, x["end"] or 0, x["new"] or "")
                    seen += n
            out.append((own, *tree.leaves(), tree.tokens[1], seen))
        return pd.DataFrame(out, columns=EDITED.names)

    kept = [c for c in rows.columns if c not in {text, edits, *TREE.names, "n_tokens"}]
    made = edited(text, *TREE.names, edits).alias("_edited")
    return rows.select(*kept, made).select(*kept, F.col("_edited.text").alias(text), *[f"_edited.{c}" for c in EDITED.names[1:]])


def _read(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()
