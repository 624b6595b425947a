"""BPE encoding and decoding of whole texts, long unsplit stretches included.

A pre-token may be one unbroken run of thousands of letters, where merging pair by
pair is slow. Such a run is cut into leaves that are encoded side by side. Then
neighbours are joined level by level: a window of tokens around each join is encoded
again and grows until it agrees with the tokens on both of its sides.

The agreement is exact: merging a string never crosses the border of two tokens if it
doesn't when those two tokens' bytes are encoded alone. So a sequence of tokens is the
encoding of its bytes when that holds for each pair of neighbours.
"""

from __future__ import annotations

import hashlib
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from vectorlab.llm.byte_bpe import ByteBpe, TextEncoder
from vectorlab.llm.rows import map_texts


class TreeBpe:
    """Encodes byte strings by joining the encodings of their leaves."""

    def __init__(self, bpe: ByteBpe, leaf_bytes: int = 64, window: int = 4):
        self.bpe, self.leaf_bytes, self.window = bpe, leaf_bytes, window

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids in order, and the number of them per byte string."""
        leaves, owners = [], []
        for i, piece in enumerate(pieces):
            if len(piece) <= self.leaf_bytes:
                leaves.append(piece)
                owners.append(i)
            else:
                cut = [piece[a : a + self.leaf_bytes] for a in range(0, len(piece), self.leaf_bytes)]
                leaves += cut
                owners += [i] * len(cut)
        ids, sizes = self.bpe.merge(leaves)
        if len(leaves) == len(pieces):
            return ids, sizes
        nodes: list[list[np.ndarray]] = [[] for _ in pieces]
        for i, (a, b) in zip(owners, pairwise(np.append(0, np.cumsum(sizes)).tolist())):
            nodes[i].append(ids[a:b])
        while any(len(n) > 1 for n in nodes):
            level = [(i, k) for i, n in enumerate(nodes) for k in range(0, len(n) - 1, 2)]
            joined = self.join([(nodes[i][k], nodes[i][k + 1]) for i, k in level])
            above: dict[int, list[np.ndarray]] = {}
            for (i, _), node in zip(level, joined):
                above.setdefault(i, []).append(node)
            for i, made in above.items():
                nodes[i] = made + nodes[i][2 * len(made) :]
        nodes_flat = [n[0] if n else np.empty(0, np.int32) for n in nodes]
        return np.concatenate(nodes_flat), np.fromiter(map(len, nodes_flat), np.int64, len(pieces))

    def spell(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bpe.token_bytes.__getitem__, ids.tolist()))

    def join(self, pairs: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
        """The encoding of each pair's bytes, from the encodings of its two sides."""
        out: list = [None] * len(pairs)
        todo, width = list(range(len(pairs))), self.window
        while todo:
            ends = [(max(0, len(pairs[i][0]) - width), min(len(pairs[i][1]), width)) for i in todo]
            ids, sizes = self.bpe.merge(
                [self.spell(np.append(pairs[i][0][a:], pairs[i][1][:b])) for i, (a, b) in zip(todo, ends)]
            )
            windows = [ids[a:b] for a, b in pairwise(np.append(0, np.cumsum(sizes)).tolist())]
            borders, of = [], []
            for k, (i, (a, b), w) in enumerate(zip(todo, ends, windows)):
                left, right = pairs[i]
                if a:
                    borders.append((left[a - 1], w[0]))
                    of.append(k)
                if b < len(right):
                    borders.append((w[-1], right[b]))
                    of.append(k)
            torn = {k for k, fits in zip(of, self.agree(borders)) if not fits}
            for k, (i, (a, b), w) in enumerate(zip(todo, ends, windows)):
                if k not in torn:
                    out[i] = np.concatenate([pairs[i][0][:a], w, pairs[i][1][b:]])
            todo, width = [todo[k] for k in sorted(torn)], 2 * width
        return out

    def agree(self, borders: list[tuple[int, int]]) -> list[bool]:
        """Whether two neighbouring tokens stay as they are when encoded together."""
        if not borders:
            return []
        ids, sizes = self.bpe.merge([self.bpe.token_bytes[a] + self.bpe.token_bytes[b] for a, b in borders])
        starts = np.append(0, np.cumsum(sizes))
        return [n == 2 and ids[s] == a and ids[s + 1] == b for (a, b), s, n in zip(borders, starts, sizes)]


def decode(bpe: ByteBpe, ids: bytes) -> str:
    """The text of packed token ids; bytes that are no UTF-8 become U+FFFD."""
    numbers = np.frombuffer(ids, "<u4").tolist()
    return b"".join(map(bpe.token_bytes.__getitem__, numbers)).decode(errors="replace")


def encode_texts(documents: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each text: id, ids (binary, little-endian unsigned 32-bit integers).

    Special tokens' strings inside a text become those tokens; none are added. One
    row comes out per row in; a null or empty text has no tokens.
    """
    spec = _spec(documents, tokenizer_path)

    def make():
        bpe = ByteBpe(spec.value)
        encoder = TextEncoder(bpe, TreeBpe(bpe).encode)
        return lambda texts: [encoder.ids(texts)]

    return map_texts(documents, make, "ids binary", id_col, text_col)


def round_trip(documents: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode each text: id, n_tokens, ids_sha256, decoded_sha256, same.

    The digests are lowercase hex: of the ids as little-endian unsigned 32-bit
    integers, and of the decoded text in UTF-8. ``same`` tells whether decoding gave
    the text back. Null and empty texts have 0 tokens and the digest of nothing.
    """
    spec = _spec(documents, tokenizer_path)

    def make():
        bpe = ByteBpe(spec.value)
        encoder = TextEncoder(bpe, TreeBpe(bpe).encode)

        def work(texts: list[str]):
            sizes, hashes, decoded, same = [], [], [], []
            for text, ids in zip(texts, encoder.ids(texts)):
                back = decode(bpe, ids)
                sizes.append(len(ids) // 4)
                hashes.append(hashlib.sha256(ids).hexdigest())
                decoded.append(hashlib.sha256(back.encode()).hexdigest())
                same.append(back == text)
            return sizes, hashes, decoded, same

        return work

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string, same boolean"
    return map_texts(documents, make, schema, id_col, text_col)


def _spec(documents: DataFrame, path: str):
    with open(path, encoding="utf-8") as f:
        return documents.sparkSession.sparkContext.broadcast(f.read())
