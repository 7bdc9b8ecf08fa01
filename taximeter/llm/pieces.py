"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

The symbols of many words lie in one flat array. In each round every word finds
its best-ranked pair of neighbours and merges all places of that pair at once,
left to right; words without a pair are done and leave the array. The result is
exactly that of merging one pair at a time: a merge can only bring up a better
pair if the merged piece is the start or end of a piece with a better rank, and
for such pieces only the leftmost place is merged in a round.

No piece has a space mark after another character, so a text falls apart into
words that never merge with each other, and each distinct word is merged once
for as long as a task remembers it.

A null or empty text has no pieces. Characters outside the vocabulary become
their UTF-8 bytes. Texts are encoded whole.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
NONE = np.iinfo(np.int64).max
# Distinct words that a task remembers, and characters it works on at a time.
WORDS_KEPT = 300_000
CHARS_AT_ONCE = 2_000_000


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of many slices of a flat array, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class Numbering(dict):
    """Numbers words from 0 in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class PieceModel:
    """The tables of one SentencePiece BPE model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        own = SentencePieceProcessor(model_proto=model)
        ids = range(own.get_piece_size())
        self.size, self.end_id, self.unk_id = len(ids), own.eos_id(), own.unk_id()
        piece = {i: own.id_to_piece(i) for i in ids}
        plain = [i for i in ids if not (own.is_control(i) or own.is_unknown(i) or own.is_byte(i) or own.is_unused(i))]
        number = {piece[i]: i for i in plain}
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in number):
            raise ValueError("a piece of this model spans two words")
        lines = any("\n" in p and len(p) > 1 for p in number)
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if lines else f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")

        # Symbols are piece ids, or the vocabulary's size plus the code point of an unknown character.
        self.of_char = np.arange(0x110000, dtype=np.int64) + self.size
        for p, i in number.items():
            if len(p) == 1:
                self.of_char[ord(p)] = i
        order = np.full(self.size, NONE)
        order[sorted(plain, key=lambda i: -own.get_score(i))] = np.arange(len(plain))
        symbol = lambda part: number.get(part, self.of_char[ord(part)] if len(part) == 1 else None)
        pairs = {}
        self.single = np.zeros(self.size, dtype=bool)  # pieces to merge one place at a time
        for p, i in number.items():
            for cut in range(1, len(p)):
                left, right = symbol(p[:cut]), symbol(p[cut:])
                if left is not None and right is not None:
                    pairs[int(left) << 32 | int(right)] = i
                    for part in (left, right):
                        if part < self.size and order[part] >= order[i]:
                            self.single[part] = True
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], dtype=np.int64)
        self.rank = order[self.merged]
        self.by_rank = np.array(sorted(plain, key=lambda i: -own.get_score(i)), dtype=np.int64)

        self.byte_id = np.zeros(256, dtype=np.int64)
        texts = []
        for i in ids:
            if own.is_byte(i):
                value = int(piece[i][3:5], 16)
                self.byte_id[value] = i
                texts.append(bytes([value]))
            elif own.is_control(i):
                texts.append(b"")
            else:
                texts.append((" ⁇ " if own.is_unknown(i) else piece[i].replace(SPACE, " ")).encode())
        self.text = np.frombuffer(b"".join(texts), dtype=np.uint8)
        self.text_length = np.array([len(t) for t in texts], dtype=np.int64)
        self.text_start = np.cumsum(self.text_length) - self.text_length
        self.spaced = np.array([piece[i].startswith(SPACE) for i in ids])
        self.forget()

    def forget(self) -> None:
        self.known = Numbering()
        self.flat = np.zeros(0, dtype=np.int32)
        self.starts = self.lengths = np.zeros(0, dtype=np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's piece; ``NONE`` if there is no such piece."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank[at], NONE)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of all words, flat, and how many each word has."""
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        chars = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        sym, word = self.of_char[chars], np.repeat(np.arange(len(words)), lengths)
        rank = np.full(len(sym), NONE)  # of a symbol with the next one of its word
        inner = np.flatnonzero(word[:-1] == word[1:])
        rank[inner] = self.ranks(sym[inner], sym[inner + 1])
        done_sym, done_word = [], []
        while len(sym):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            size = np.diff(np.r_[first, len(sym)])
            best = np.repeat(np.minimum.reduceat(rank, first), size)
            active = best < NONE
            if not active.all():
                done_sym.append(sym[~active])
                done_word.append(word[~active])
                sym, word, rank, best = sym[active], word[active], rank[active], best[active]
                if not len(sym):
                    break
            hit = np.flatnonzero(rank == best)
            # Of overlapping places every other one is merged, from the left.
            new_run = np.r_[True, np.diff(hit) > 1]
            run_start = np.flatnonzero(new_run)[np.cumsum(new_run) - 1]
            hit = hit[(np.arange(len(hit)) - run_start) % 2 == 0]
            piece = self.by_rank[rank[hit]]
            leftmost = np.r_[True, word[hit[1:]] != word[hit[:-1]]]
            chosen = leftmost | ~self.single[piece]
            hit, piece = hit[chosen], piece[chosen]
            sym[hit] = piece
            keep = np.ones(len(sym), dtype=bool)
            keep[hit + 1] = False
            at = hit - np.arange(len(hit))  # where the merged symbols are afterwards
            sym, word, rank = sym[keep], word[keep], rank[keep]
            changed = np.concatenate([at, at[at > 0] - 1])
            changed = changed[changed < len(sym) - 1]
            pair = word[changed] == word[changed + 1]
            rank[at] = NONE
            changed = changed[pair]
            rank[changed] = self.ranks(sym[changed], sym[changed + 1])
        sym, word = np.concatenate(done_sym), np.concatenate(done_word)
        order = np.argsort(word, kind="stable")
        sym, word = sym[order], word[order]
        unknown = sym >= self.size
        if unknown.any():
            points = sym[unknown] - self.size
            count = np.ones(len(sym), dtype=np.int64)
            count[unknown] = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
            octets = np.frombuffer(points.astype("<u4").tobytes().decode("utf-32-le").encode(), dtype=np.uint8)
            sym, word, unknown = np.repeat(sym, count), np.repeat(word, count), np.repeat(unknown, count)
            sym[unknown] = self.byte_id[octets]
        return sym.astype(np.int32), np.bincount(word, minlength=len(words))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, flat, each with the end id, and how many each text has."""
        if len(self.known) > WORDS_KEPT:
            self.forget()
        split = [self.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        counts = np.array([len(w) for w in split], dtype=np.int64)
        words = list(chain.from_iterable(split))
        before = len(self.known)
        number = np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))
        if len(self.known) > before:
            ids, lengths = self.merge(list(islice(self.known, before, None)))
            self.starts = np.r_[self.starts, len(self.flat) + np.cumsum(lengths) - lengths]
            self.lengths = np.r_[self.lengths, lengths]
            self.flat = np.r_[self.flat, ids]
        lengths = self.lengths[number]
        total = np.r_[0, np.cumsum(lengths)]
        ends = np.cumsum(counts)
        per_text = total[ends] - total[ends - counts]
        out = np.full(int(total[-1]) + len(texts), self.end_id, dtype=np.int32)
        last = np.cumsum(per_text + 1) - 1
        inner = np.ones(len(out), dtype=bool)
        inner[last] = False
        out[inner] = self.flat[spans(self.starts[number], lengths)]
        return out, per_text + 1

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts of flat ids. Bytes that are not UTF-8 become replacement characters."""
        lengths = self.text_length[ids]
        octets = self.text[spans(self.text_start[ids], lengths)].tobytes()
        total = np.r_[0, np.cumsum(lengths)]
        ends = np.cumsum(counts)
        texts = []
        for start, end in zip((ends - counts).tolist(), ends.tolist()):
            # The mark put before the text goes again; ids without text may stand before it.
            while start < end and not lengths[start]:
                start += 1
            skip = int(start < end and self.spaced[ids[start]])
            texts.append(octets[total[start] + skip : total[end]].decode(errors="replace"))
        return texts


@lru_cache(maxsize=2)
def piece_model(model: bytes) -> PieceModel:
    return PieceModel(model)


def portions(sizes: list[int], most: int) -> list[tuple[int, int]]:
    """Ranges of rows of about ``most`` characters, at least one row each."""
    out, start, total = [], 0, 0
    for i, n in enumerate(sizes):
        if total and total + n > most:
            out.append((start, i))
            start, total = i, 0
        total += n
    return [*out, (start, len(sizes))] if sizes else out


def encode(text: Column, model_file: str) -> Column:
    """The piece ids of a text with the end id, as an array of ints."""
    with open(model_file, "rb") as f:
        model = f.read()

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        own, values = piece_model(model), [t or "" for t in texts.to_pylist()]
        ids, counts = [np.zeros(0, dtype=np.int32)], [np.zeros(1, dtype=np.int64)]
        for start, end in portions([len(t) for t in values], CHARS_AT_ONCE):
            some, count = own.encode(values[start:end])
            ids.append(some)
            counts.append(count)
        offsets = np.cumsum(np.concatenate(counts)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))

    return ids_of(text)


def decode(ids: Column, model_file: str) -> Column:
    """The text of an array of piece ids; null gives an empty text."""
    with open(model_file, "rb") as f:
        model = f.read()

    @F.arrow_udf("string")
    def text_of(lists: pa.Array) -> pa.Array:
        own, counts = piece_model(model), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        flat, texts, at = lists.flatten().to_numpy(zero_copy_only=False), [], 0
        for start, end in portions(counts.tolist(), CHARS_AT_ONCE):
            size = int(counts[start:end].sum())
            texts += own.decode(flat[at : at + size], counts[start:end])
            at += size
        return pa.array(texts, pa.string())

    return text_of(ids)
