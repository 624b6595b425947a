"""Line-first cleaning: judge each line, drop those that fail, then judge the document.

A line fails when it reads like navigation, glued-on signs, shouting, one phrase over
and over, known boilerplate, or has no sentence mark at all. A sentence may run over several
lines, so prose is judged alike however it is wrapped. A document is rejected
when its failing lines held more than a set share of its words, when it is very short,
or when most of its words stand in repeated three-word windows.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorlab.llm.rows import batch_rows, map_texts

SYMBOLS = "#*$%&|<>"
SEPARATORS = {"|", "»", "›", "•", "·", ">", "/"}
SENTENCE_MARK = re.compile(r"[.!?:;…。！？؟]")
SHOUT = re.compile(r"[!?]{2}")
#: Phrases that web pages add around their text.
BOILERPLATE = re.compile(
    r"(?i)lorem ipsum|enable javascript|javascript is (?:disabled|required)|(?:accept|uses?) (?:all )?cookies"
    r"|skip to (?:main )?content|click here to|add to (?:cart|basket)|back to top"
)
MIN_WORDS = 50


def sentence_lines(lines: list[str]) -> list[bool]:
    """For each line, whether it has a sentence mark or a sentence runs on into or out of it.

    A sentence runs on when a line ends without a mark and the next one starts with a small letter.
    """
    marked = [SENTENCE_MARK.search(line) is not None for line in lines]
    for i in range(len(lines) - 1):
        end, start = lines[i].rstrip()[-1:], lines[i + 1].lstrip()[:1]
        if end and start.islower() and not SENTENCE_MARK.match(end):
            marked[i] = marked[i + 1] = True
    return marked


def line_fails(line: str, in_sentence: bool) -> bool:
    """Whether the rules drop a line; a line without words never fails."""
    words = line.split()
    n = len(words)
    if not n:
        return False
    if sum(w in SEPARATORS for w in words) >= max(2, 0.15 * n):
        return True  # navigation
    if sum(map(line.count, SYMBOLS)) > 0.5 * n and n > 1:
        return True  # signs between or glued to the words
    if n > 2 and len(SHOUT.findall(line)) > 0.3 * n:
        return True
    if n >= 12 and len(set(words)) < 0.2 * n**0.9:
        return True  # one phrase over and over
    if n >= 4 and not in_sentence:
        return True
    return BOILERPLATE.search(line) is not None


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that the text holds twice or more."""
    n = len(words)
    if n < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    pair = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
    _, which, times = np.unique(pair[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    again = times[which] > 1
    hit = np.zeros(n, bool)
    for k in range(3):
        hit[k : n - 2 + k] |= again
    return int(hit.sum())


def judge(text: str, max_lost: float = 0.5) -> tuple:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, clean text."""
    # On bytes, split() cuts at exactly the six ASCII white-space characters.
    words = text.encode().split()
    seen, copies, lost, lines = set(), 0, 0, []
    whole = text.split("\n")
    for line, in_sentence in zip(whole, sentence_lines(whole)):
        own = len(line.encode().split())
        if own:
            copies += line in seen
            seen.add(line)
            if line_fails(line, in_sentence):
                lost += own
                continue
        lines.append(line)
    n = len(words)
    repeats = repeated_words(words)
    failed = n < MIN_WORDS or 100 * repeats > 50 * n
    chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    kept = not failed and lost <= max_lost * n
    return n, chars, sum(map(text.count, SYMBOLS)), copies, repeats, failed, kept, "\n".join(lines)


SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"


def quality_report(documents: DataFrame, max_lost: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its counts, whether the basic rules reject it, and the verdict.

    Null and empty texts have no words and are rejected. Repeated rows are judged
    alike, each on its own.
    """

    def make():
        return lambda texts: list(zip(*(judge(t, max_lost)[:-1] for t in texts)))

    return map_texts(documents, make, SCHEMA, id_col, text_col)


def clean_documents(documents: DataFrame, max_lost: float = 0.5, text_col: str = "text") -> DataFrame:
    """The kept documents with their failing lines taken out and all other columns as they are."""

    @F.pandas_udf("string")
    def cleaned(texts):
        return texts.map(lambda t: (r := judge(t or "", max_lost))[-2] and r[-1] or None)

    cleaned = cleaned.asNondeterministic()  # the filter below would run it a second time
    batch_rows(documents)
    column = F.col(f"`{text_col}`")
    return documents.withColumn(text_col, cleaned(column.cast("string"))).where(column.isNotNull())
