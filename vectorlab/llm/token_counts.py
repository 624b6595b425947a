"""Token counts of whole texts under a byte-level BPE vocabulary.

Pre-tokens are merged in batches: one ragged numpy array holds them all, every step
applies the lowest-rank pair of each sequence at once, and the symbols that survive
are counted. See ``ByteBpe.merge``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorlab.llm.byte_bpe import ByteBpe, TextEncoder
from vectorlab.llm.rows import map_texts


def token_counts(
    documents: DataFrame, tokenizer_path: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Count the tokens of each text: id, n_bytes, n_tokens, over_limit.

    ``tokenizer_path`` names a byte-level BPE ``tokenizer.json``; the session's own
    process reads it, so executors need no copy. A special token's string inside a
    text counts as that one token. One row comes out for each row that goes in,
    repeated rows and null ids included; a null or empty text has 0 tokens.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = documents.sparkSession.sparkContext.broadcast(f.read())

    def make():
        bpe = ByteBpe(spec.value)
        encoder = TextEncoder(bpe, bpe.merge)

        def work(texts: list[str]):
            return [len(t.encode()) for t in texts], encoder.counts(texts)

        return work

    counted = map_texts(documents, make, "n_bytes long, n_tokens long", id_col, text_col)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
