"""License scans: exact set-similarity search of license notices in text blocks.

A block is a window of words, each half over its neighbour. A template matches a block that holds
at least ``share`` of the template's distinct words. The template's words are ordered
by their frequency in the whole corpus, rarest first. A match must hold one of the
first few (prefix filter), have enough words (length filter), and still be able to
reach the share from the place of its first common word (positional filter).
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorlab.llm.rows import map_texts

#: Phrases that name a license by themselves.
PHRASES = {b"gnu general public license": "gpl", b"apache license": "apache", b"cc by": "cc-by", b"mit license": "mit"}
#: Opening sentences of common license notices.
TEMPLATES = {
    "apache": "licensed under the apache license version 2.0 you may not use this file except in compliance with the license",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that"
    " the following conditions are met",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general"
    " public license as published by the free software foundation",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
    " granted",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
    " documentation files to deal in the software without restriction",
    "mpl": "this source code form is subject to the terms of the mozilla public license v 2.0",
}
#: Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def word_frequencies(documents: DataFrame, words: set[bytes], text_col: str = "text") -> dict[bytes, int]:
    """How often each of a few given words occurs in the whole corpus."""

    def make():
        def work(texts: list[bytes]):
            found = Counter(w for t in texts for w in words_of(t) if w in words)
            return [[{w.decode(): n for w, n in found.items()} if not i else {} for i in range(len(texts))]]

        return work

    rows = documents.select(F.lit(0).alias("one"), F.col(f"`{text_col}`").alias("text"))
    counts = map_texts(rows, make, "found map<string, long>", "one", "text", as_bytes=True)
    totals = counts.where(F.size("found") > 0).select(F.explode("found").alias("w", "n")).groupBy("w").agg(F.sum("n"))
    return {w.encode(): n for w, n in totals.collect()}


class TemplateIndex:
    """Templates under their rarest words."""

    def __init__(self, templates: dict[str, str], frequency: dict[bytes, int], share: float, block: int = 48):
        self.block, self.prefix = block, {}
        self.ordered = {
            name: sorted(set(words_of(t.encode())), key=lambda w: (frequency.get(w, 0), w)) for name, t in templates.items()
        }
        self.need = {name: math.ceil(share * len(words) - 1e-9) for name, words in self.ordered.items()}
        for name, words in self.ordered.items():
            for place, word in enumerate(words[: len(words) - self.need[name] + 1]):
                self.prefix.setdefault(word, []).append((name, place))

    def matches(self, words: list[bytes]) -> dict[str, float]:
        """The best share of each template that some block of the words meets."""
        best: dict[str, float] = {}
        if self.prefix.keys().isdisjoint(words):
            return best
        step = self.block // 2
        for start in range(0, max(1, len(words) - step), step):
            block = set(words[start : start + self.block])
            tried = set()
            for word in self.prefix.keys() & block:
                for name, place in self.prefix[word]:
                    ordered, need = self.ordered[name], self.need[name]
                    if len(block) < need or len(ordered) - place < need or name in tried:
                        continue
                    tried.add(name)
                    common = len(block.intersection(ordered))
                    if common >= need:
                        best[name] = max(best.get(name, 0.0), common / len(ordered))
        return best


def phrase_places(words: list[bytes]) -> list[tuple[int, str]]:
    """(first word's number, label) for each place where a phrase stands."""
    line, found = b" " + b" ".join(words) + b" ", []
    for phrase, label in PHRASES.items():
        at = line.find(b" " + phrase + b" ")
        while at >= 0:
            found.append((line.count(b" ", 0, at), label))
            at = line.find(b" " + phrase + b" ", at + 1)
    return found


def scan_licenses(
    documents: DataFrame, templates: dict[str, str] | None = None, share: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: n_words, phrase places, labels, and the best match as a score.

    A phrase scores 1. Null and empty texts have no words, no labels and score 0.
    """
    templates = templates or TEMPLATES
    vocabulary = {w for t in templates.values() for w in words_of(t.encode())}
    index = TemplateIndex(templates, word_frequencies(documents, vocabulary, text_col), share)

    def make():
        def one(text: bytes) -> tuple:
            words = words_of(text)
            places, near = phrase_places(words), index.matches(words)
            base = {label for _, label in places}
            starts = [n for n, _ in places]
            labels = ",".join(sorted(base | near.keys()))
            score = 1.0 if base else max(near.values(), default=0.0)
            return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), labels, score

        return lambda texts: list(zip(*map(one, texts)))

    schema = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return map_texts(documents, make, schema, id_col, text_col, as_bytes=True)
