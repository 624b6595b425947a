"""Byte-level BPE vocabulary and a merge kernel that works on many sequences at once.

The vocabulary comes from a ``tokenizer.json`` file with a byte-level BPE model.
``merge`` holds the sequences as one ragged numpy array and, in each step, applies
the lowest-rank pair of every sequence at the same time.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import regex

NO_PAIR = np.int32(2**31 - 1)

#: The split pattern of byte-level BPE: contractions, words, numbers, signs, white space.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    letters, free = [], 256
    for b in range(256):
        if b in shown:
            letters.append(chr(b))
        else:
            letters.append(chr(free))
            free += 1
    return letters


class ByteBpe:
    """A byte-level BPE model: vocabulary, merge ranks and special tokens."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model, pre = spec["model"], spec.get("pre_tokenizer") or {}
        if model.get("type") != "BPE" or pre.get("type") != "ByteLevel" or spec.get("normalizer"):
            raise ValueError("expected a byte-level BPE tokenizer without a normalizer")
        if pre.get("add_prefix_space") or not pre.get("use_regex", True) or model.get("ignore_merges"):
            raise ValueError("unsupported byte-level BPE options")
        vocab = model["vocab"]
        letters = byte_letters()
        byte_of = {c: b for b, c in enumerate(letters)}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.token_bytes = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(byte_of[c] for c in token)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.byte_ids = np.array([vocab[c] for c in letters], np.int32)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left = np.array([vocab[a] for a, _ in pairs], np.int64)
        right = np.array([vocab[b] for _, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        made = {int(t): r for r, t in reversed(list(enumerate(self.merged)))}
        if any(made.get(int(t), -1) >= r for side in (left, right) for r, t in enumerate(side)):
            raise ValueError("a merge uses a token that only a later merge makes")
        keys = left << 32 | right
        self.rank_order = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = np.append(keys[self.rank_order], np.int64(2**62))
        self.rank_order = np.append(self.rank_order, NO_PAIR)
        every = np.arange(65536)
        self.byte_ranks = self.ranks(self.byte_ids[every >> 8], self.byte_ids[every & 255])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of tokens, or ``NO_PAIR``."""
        key = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.rank_order[at], NO_PAIR)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode byte strings: all token ids in order, and the number of them per string."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        raw = np.frombuffer(b"".join(pieces), np.uint8)
        if not len(raw):
            return np.empty(0, np.int32), np.zeros(len(pieces), np.int64)
        seq = np.repeat(np.arange(len(pieces), dtype=np.int32), sizes)
        ids = self.byte_ids[raw]
        rank = np.full(len(raw), NO_PAIR, np.int32)
        rank[:-1] = self.byte_ranks[raw[:-1].astype(np.int32) << 8 | raw[1:]]
        rank[:-1][seq[1:] != seq[:-1]] = NO_PAIR
        done_ids, done_seq = [], []
        while len(ids):
            first = np.flatnonzero(np.append(True, seq[1:] != seq[:-1]))
            lowest = np.minimum.reduceat(rank, first)
            lowest = np.repeat(lowest, np.diff(np.append(first, len(ids))))
            ended = lowest == NO_PAIR
            if ended.any():
                done_ids.append(ids[ended])
                done_seq.append(seq[ended])
                going = ~ended
                ids, seq, rank, lowest = ids[going], seq[going], rank[going], lowest[going]
                if not len(ids):
                    break
            at = np.flatnonzero(rank == lowest)
            # In a run such as aaaa the pairs overlap: take every other one from the left.
            run = np.append(True, np.diff(at) != 1)
            if not run.all():
                begins = np.flatnonzero(run)
                offset = np.arange(len(at)) - np.repeat(begins, np.diff(np.append(begins, len(at))))
                at = at[offset % 2 == 0]
            ids[at] = self.merged[rank[at]]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            ids, seq, rank = ids[keep], seq[keep], rank[keep]
            # Only the pairs that hold a merged token have a new rank.
            begin = np.concatenate([at, at[at > 0] - 1])
            end = np.minimum(begin + 1, len(ids) - 1)
            linked = (end > begin) & (seq[begin] == seq[end])
            rank[begin] = np.where(linked, self.ranks(ids[begin], ids[end]), NO_PAIR)
        all_seq = np.concatenate(done_seq)
        order = np.argsort(all_seq, kind="stable")
        return np.concatenate(done_ids)[order], np.bincount(all_seq, minlength=len(pieces))


class Units(dict):
    """Numbers the distinct units of texts; ``new`` lists those without a value yet.

    A unit is a plain string (it follows a single space) or a pair of that space, or
    nothing, and a string. A plain unit that touches further white space can't
    be encoded alone and has number -1.
    """

    def __init__(self):
        super().__init__()
        self.new: list = []
        self.count = 0

    def __missing__(self, unit) -> int:
        if isinstance(unit, str) and (not unit or unit[0].isspace() or unit[-1].isspace()):
            self[unit] = -1
            return -1
        self[unit] = at = self.count
        self.count += 1
        self.new.append(unit)
        return at


class TextEncoder:
    """Encodes whole texts through their repeated parts.

    The split pattern always begins a new piece at a single space between two
    other characters. A text cut there gives units that can be encoded alone, and
    most of them repeat. ``encode`` takes byte strings and returns all their token
    ids in order and the number of them per string. After ``limit`` distinct units
    the memory of them starts afresh, which changes no result.
    """

    def __init__(self, bpe: ByteBpe, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], limit: int = 400_000):
        self.bpe, self.encode, self.limit = bpe, encode, limit
        self.edge = regex.compile(r"(?<=\S) (?=\S)")
        self.special = regex.compile("|".join(map(regex.escape, sorted(bpe.special, key=len, reverse=True))) or r"(?!)")
        self.words = regex.compile(WORD_PATTERN)
        # Letters and digits newer than Python's own Unicode tables count as signs.
        every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
        newer = frozenset(c for c in regex.findall(r"[\p{L}\p{N}]", every) if unicodedata.category(c) == "Cn")
        self.newer = newer
        self.forget()

    def forget(self) -> None:
        self.units, self.values, self.sizes = Units(), [], np.empty(0, np.int64)

    def split(self, unit: str) -> list[str]:
        """The pieces that the split pattern makes of a unit."""
        if unit.isascii() or not (newer := self.newer.intersection(unit)):
            return self.words.findall(unit)
        # A stand-in sign of one character keeps every position.
        shadow = unit.translate({ord(c): "\u2020" for c in newer})
        return [unit[m.start() : m.end()] for m in self.words.finditer(shadow)]

    def number(self, text: str) -> list[int]:
        """The unit numbers of a text without special tokens."""
        first, *rest = text.split(" ")
        if not rest or first and not first[-1].isspace():
            numbers = [self.units["", first], *map(self.units.__getitem__, rest)]
            if -1 not in numbers:
                return numbers
        first, *rest = self.edge.split(text)
        return [self.units["", first], *(self.units[" ", x] for x in rest)]

    def learn(self) -> None:
        """Encode the units seen for the first time."""
        new, self.units.new = self.units.new, []
        if not new:
            return
        pieces, ends = [], []
        for unit in new:
            if isinstance(unit, str) and unit.isalpha() and self.newer.isdisjoint(unit):
                pieces.append(" " + unit)
            else:
                pieces += self.split(" " + unit if isinstance(unit, str) else unit[0] + unit[1])
            ends.append(len(pieces))
        ids, sizes = self.encode([p.encode() for p in pieces])
        stops = np.append(0, np.cumsum(sizes))[np.append(0, ends)]
        raw = ids.astype("<u4").tobytes()
        self.values += [raw[4 * a : 4 * b] for a, b in pairwise(stops.tolist())]
        self.sizes = np.append(self.sizes, np.diff(stops))

    def texts(self, texts: list[str]) -> list[list[int]]:
        """The unit numbers of each text; special tokens have the numbers -1 - id."""
        if self.units.count > self.limit:
            self.forget()
        out = []
        for text in texts:
            numbers, start = [], 0
            for m in self.special.finditer(text):
                numbers += self.number(text[start : m.start()]) if m.start() > start else []
                numbers.append(-1 - self.bpe.special[m[0]])
                start = m.end()
            out.append(numbers + self.number(text[start:]) if start < len(text) else numbers)
        self.learn()
        return out

    def counts(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        out = []
        for numbers in self.texts(texts):
            at = np.array(numbers, np.int64)
            plain = at[at >= 0]
            out.append(int(self.sizes[plain].sum()) + len(at) - len(plain))
        return out

    def ids(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text as little-endian unsigned 32-bit integers."""
        special = {-1 - i: i.to_bytes(4, "little") for i in self.bpe.special.values()}
        return [b"".join([self.values[n] if n >= 0 else special[n] for n in numbers]) for numbers in self.texts(texts)]
