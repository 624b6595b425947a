"""Chat formatting: conversations as token ids with a loss mask, readable back exactly.

Each segment (role, text) is encoded on its own and reserved ids are spliced between
them, so no text can produce a turn mark. Control strings inside texts are escaped
with a backslash, which decoding takes out again. The loss mask comes from prefix sums
over the marks that open and close an assistant's text.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorlab.llm.byte_bpe import ByteBpe, TextEncoder
from vectorlab.llm.rows import map_texts

MARKS = ("<|turn|>", "<|text|>", "<|end|>")
#: Control strings of common chat templates.
CONTROL = (*MARKS, "<|endoftext|>", "<|im_start|>", "<|im_end|>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<s>", "</s>")
FIND_CONTROL = re.compile("|".join(map(re.escape, sorted(CONTROL, key=len, reverse=True))))


def escape(text: str) -> str:
    """Double every backslash and put a single one inside each control string."""
    return FIND_CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def format_turns(conversations: DataFrame, tokenizer_path: str) -> DataFrame:
    """Each turn (conv_id, turn, role, text) with its ids and loss mask.

    ``ids`` are packed little-endian 32-bit integers: mark, role, mark, text, mark. The
    three marks take the ids after the vocabulary's last. ``loss`` has a byte 1 for each
    id of an assistant's text. Null roles and texts count as empty; every row is kept.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = conversations.sparkSession.sparkContext.broadcast(f.read())
    # The role can't hold a line feed once it is escaped, so the first one ends it.
    role = F.regexp_replace(F.coalesce("role", F.lit("")), "[\\n]", " ")
    rows = conversations.select(
        F.struct("conv_id", "turn").alias("key"),
        F.concat(role, F.lit("\n"), F.coalesce("text", F.lit(""))).alias("said"),
    )

    def make():
        bpe = ByteBpe(spec.value)
        encoder = TextEncoder(bpe, bpe.merge)
        turn, text_mark, end = range(len(bpe.token_bytes), len(bpe.token_bytes) + 3)

        def work(texts: list[str]):
            parts = [t.partition("\n")[::2] for t in texts]
            coded = encoder.ids([escape(x) for p in parts for x in p])
            all_ids, masks = [], []
            for i, (role, _) in enumerate(parts):
                head, body = (np.frombuffer(x, "<u4") for x in coded[2 * i : 2 * i + 2])
                ids = np.concatenate([[turn], head, [text_mark], body, [end]]).astype("<u4")
                opens = (ids == text_mark) & (role == "assistant")
                closes = (ids == end) & (role == "assistant")
                inside = np.cumsum(opens) - np.cumsum(closes) - opens
                all_ids.append(ids.tobytes())
                masks.append(inside.astype(np.uint8).tobytes())
            return all_ids, masks

        return work

    return map_texts(rows, make, "ids binary, loss binary", "key", "said").select("key.*", "ids", "loss")


def read_back(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """Digest each conversation from its formatted turns alone.

    Rows stream through in order of conversation and turn, so a conversation of any
    length needs memory for one batch only. Equal turn numbers are ordered by content.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = turns.sparkSession.sparkContext.broadcast(f.read())
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def run(batches):
        bpe = ByteBpe(spec.value)
        first = len(bpe.token_bytes)
        spelled = [*bpe.token_bytes, *(m.encode() for m in MARKS)]

        def text(ids: np.ndarray) -> str:
            return b"".join(map(spelled.__getitem__, ids.tolist())).decode(errors="replace")

        key, state = None, None

        def closed():
            return pa.RecordBatch.from_pylist(
                [{"conv_id": key[0], "n_turns": state[0], "turns_sha256": state[1].hexdigest(), "loss_chars": state[2],
                  "loss_sha256": state[3].hexdigest(), "formatted_chars": state[4]}],
                schema=pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                                  ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]),
            )

        for batch in batches:
            done = []
            for conv, raw, mask in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "ids", "loss"))):
                if key != (conv,):
                    if key:
                        done.append(closed())
                    key, state = (conv,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids, loss = np.frombuffer(raw, "<u4"), np.frombuffer(mask, np.uint8)
                at = int(np.flatnonzero(ids == first + 1)[0])
                learned = unescape(text(ids[loss == 1]))
                state[0] += 1
                state[1].update(f"{unescape(text(ids[1:at]))}\n{unescape(text(ids[at + 1 : -1]))}\n".encode())
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(text(ids))
            yield from done
        if key:
            yield closed()

    rows = turns.select(F.col("conv_id").cast("long"), "turn", "ids", "loss")
    placed = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "ids")
    return placed.mapInArrow(run, schema)
