"""Finding personal data: wide candidate generators, then boosted trees that choose.

Strict patterns with checks (card checksum, address range, digit counts) always count.
Looser generators propose further, overlapping spans: numbers in other groupings, phone
numbers without a plus, addresses spelled "name at host dot org". Boosted trees weigh
their format and context, and a threshold per kind, set for a wanted precision on
held-out rows, decides which become redactions.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorlab.llm.boosting import BoostedTrees
from vectorlab.llm.rows import map_texts

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number only begins where no digit stands before it, which keeps long runs linear.
DIGIT = re.compile(r"[0-9]")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Loose proposals: neighbouring groups of digits, and spelled-out mail addresses.
GROUP = re.compile(r"[0-9]+")
GAP = re.compile(r"[ ().-]{1,2}")
MOST_DIGITS = 19
SPELLED = re.compile(r"(?<![\w.])[\w.+-]{1,64} ?[\[(]? ?at ?[\])]? ?[\w-]{1,63}(?: ?[\[(]? ?dot ?[\])]? ?[\w-]{2,24})+", re.A)
CONTEXT = {
    "email": ("mail", "contact", "write", "reach"),
    "ip": ("ip", "host", "server", "address"),
    "card": ("card", "visa", "credit", "pay"),
    "phone": ("phone", "tel", "call", "fax", "mobile"),
}


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(DIGIT.findall(text))


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of the spans that pass the strict patterns and checks."""
    found = []
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at)):
            last = m.end()
            found.append((0, start, last))
        at = text.find("@", max(at + 1, last))
    if DIGIT.search(text):
        for m in IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                found.append((1, *m.span()))
        for m in CARD.finditer(text):
            if 16 <= len(d := digits_of(m[0])) <= 19 and luhn(d):
                found.append((2, *m.span()))
        for m in PHONE.finditer(text):
            if 8 <= len(digits_of(m[0])) <= 15:
                found.append((3, *m.span()))
    return found


def number_runs(text: str) -> list[tuple[int, int, int]]:
    """(start, end, digits) of every run of neighbouring digit groups, overlaps included."""
    groups = [m.span() for m in GROUP.finditer(text)]
    found = []
    for i, (start, _) in enumerate(groups):
        if start and text[start - 1] in "+(":
            if start == 1 or not (text[start - 2].isascii() and text[start - 2].isalnum()):
                start -= 1
        elif start and text[start - 1].isascii() and text[start - 1].isalpha():
            continue
        digits = 0
        for j in range(i, len(groups)):
            a, b = groups[j]
            digits += b - a
            if digits > MOST_DIGITS or j > i and not GAP.fullmatch(text, groups[j - 1][1], a):
                break
            if digits > 1 and not (text[b : b + 1].isascii() and text[b : b + 1].isalpha()):
                found.append((start, b, digits))
    return found


def proposals(text: str) -> list[tuple[int, int, int]]:
    """Loose candidates of every kind; they may overlap each other and the strict spans."""
    found = []
    if DIGIT.search(text):
        for a, b, n in number_runs(text):
            found += [(k, a, b) for k, ok in ((1, n <= 12 and text.count(".", a, b) == 3), (2, 13 <= n <= 19), (3, 7 <= n <= 15)) if ok]
    if "dot" in text:
        found += [(0, *m.span()) for m in SPELLED.finditer(text)]
    return found


def features(text: str, kind: int, start: int, end: int) -> list[float]:
    """Format and context of one candidate."""
    span, before = text[start:end], text[max(0, start - 40) : start].lower()
    digits = digits_of(span)
    groups = [len(g) for g in re.split("[^0-9]+", span) if g]
    parts = [int(g) for g in span.split(".") if g.isdecimal() and len(g) < 9]
    return [
        len(digits), len(groups), max(groups, default=0), min(groups, default=0),
        span.count("."), span.count("-"), span.count(" "), span.count("("), span[0] == "+", span[0] == "(",
        len(digits) > 1 and luhn(digits), len(parts) == 4 and max(parts) <= 255,
        any(w in before for w in CONTEXT[KINDS[kind]]),
        before[-1:].isalnum() or before[-1:] in "=\"'#$", text[end : end + 1].isalnum(), "dot" in span,
    ]


def rewritten(kind: int, span: str) -> list[str]:
    """Other ways of writing a true span, as examples for the loose formats."""
    d = digits_of(span)
    if kind == 0:
        return [span.replace("@", " at ").replace(".", " dot ")]
    if kind == 2:
        return [".".join(d[i : i + 4] for i in range(0, len(d), 4))]
    if kind == 3 and len(d) >= 10:
        return [f"({d[-10:-7]}) {d[-7:-4]}-{d[-4:]}"]
    return []


def examples(text: str) -> list[tuple[int, float, list[float]]]:
    """(kind, label, features) of the candidates in one text.

    True are the strict spans, and their rewritings in the same place if a word nearby
    names the kind. False are the other candidates, rewritings without such a word, and
    spans that cut a rewriting or join it with its neighbour.
    """
    strict = strict_spans(text)
    out = [(k, 1.0, features(text, k, a, b)) for k, a, b in strict]
    for k, a, b in strict:
        for new in rewritten(k, text[a:b]):
            for label, lead in ((1.0, f" {CONTEXT[KINDS[k]][0]} "), (0.0, " ")):
                placed = text[max(0, a - 40) : a] + lead
                if not label and any(w in placed[-40:].lower() for w in CONTEXT[KINDS[k]]):
                    continue
                at, end = len(placed), len(placed) + len(new)
                out.append((k, label, features(placed + new + text[b : b + 1], k, at, end)))
                if label and k:
                    twice = f"{placed}{new} {new}"
                    whole = {(at, end), (end + 1, len(twice))}
                    near = [(c, d) for kind, c, d in proposals(twice) if kind == k and d > at]
                    out += [(k, float((c, d) in whole), features(twice, k, c, d)) for c, d in near]
    taken = covered(text, strict)
    out += [(k, 0.0, features(text, k, a, b)) for k, a, b in proposals(text) if not any(taken[a:b])]
    return out


def covered(text: str, spans: list[tuple[int, int, int]]) -> bytearray:
    """One byte per character, 1 inside the spans."""
    marks = bytearray(len(text))
    for _, a, b in spans:
        marks[a:b] = b"\1" * (b - a)
    return marks


class SpanModel:
    """One set of boosted trees and one threshold for each kind of span."""

    def __init__(self, rows: list[tuple[int, float, list[float]]], precision: float = 0.99):
        self.trees, self.threshold = {}, {}
        for kind in range(len(KINDS)):
            x = np.array([f for k, _, f in rows if k == kind], float).reshape(-1, 16)
            y = np.array([label for k, label, _ in rows if k == kind])
            held = np.arange(len(y)) % 3 == 0
            if min(y[~held].sum(), (1 - y[~held]).sum(), y[held].sum()) < 10:
                continue  # too few examples: the strict patterns stand alone
            trees = BoostedTrees().fit(x[~held], y[~held])
            p = trees.predict(x[held])
            order = np.argsort(-p, kind="stable")
            right = np.cumsum(y[held][order]) / np.arange(1, len(p) + 1)
            # A threshold must not cut through equal scores.
            ends = np.append(p[order][1:] != p[order][:-1], True)
            if good := np.flatnonzero(ends & (right >= precision)).tolist():
                self.trees[kind], self.threshold[kind] = trees, max(0.5, float(p[order][good[-1]]))

    def chosen(self, text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """The proposals worth a redaction that touch no span already taken, best first."""
        marks, rated = covered(text, taken), []
        free = [(k, a, b) for k, a, b in proposals(text) if k in self.trees and not any(marks[a:b])]
        for kind in {k for k, _, _ in free}:
            own = [x for x in free if x[0] == kind]
            scores = self.trees[kind].predict(np.array([features(text, *x) for x in own], float))
            rated += [(-p, *x) for p, x in zip(scores.tolist(), own) if p >= self.threshold[kind]]
        added: list[tuple[int, int, int]] = []
        for _, k, a, b in sorted(rated):
            if not any(marks[a:b]):
                added.append((k, a, b))
                marks[a:b] = b"\1" * (b - a)
        return added


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


def train(documents: DataFrame, sample_texts: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> SpanModel:
    """Fit the model on the candidates of about ``sample_texts`` texts, chosen by a hash of their ids."""
    every = max(1, documents.count() // sample_texts)
    column = F.col(f"`{text_col}`")
    rows = documents.where(F.pmod(F.xxhash64(F.col(f"`{id_col}`")), F.lit(every)) == 0).where(column.rlike("[0-9@]"))

    def make():
        def work(texts: list[str]):
            found = [examples(t)[:50] for t in texts]
            return [[[float(k), label, *map(float, f)] for k, label, f in e] for e in found]

        return lambda texts: [work(texts)]

    found = map_texts(rows.limit(2 * sample_texts), make, "found array<array<double>>", id_col, text_col)
    flat = found.select(F.explode("found").alias("r")).limit(5 * sample_texts).collect()
    return SpanModel(sorted((int(r[0][0]), r[0][1], r[0][2:]) for r in flat))


def find_personal_data(
    documents: DataFrame, model: SpanModel | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: counts of strict spans by kind, their digest, and all spans.

    Spans are written kind:start:end in code points, end exclusive, by kind and start.
    A null or empty text has none. Repeated rows each get their own result.
    """
    model = documents.sparkSession.sparkContext.broadcast(model or train(documents, id_col=id_col, text_col=text_col))

    def make():
        def one(text: str) -> tuple:
            base = strict_spans(text)
            kinds = [k for k, _, _ in base]
            spans = written(base + model.value.chosen(text, base))
            return *map(kinds.count, range(4)), hashlib.sha256(written(base).encode()).hexdigest(), spans

        return lambda texts: list(zip(*map(one, texts)))

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return map_texts(documents, make, f"{counts}, base_sha256 string, spans string", id_col, text_col)


def redact(text: str, spans: str) -> str:
    """The text with each span replaced by its kind in angle brackets."""
    cuts = sorted(((int(a), int(b), k) for k, a, b in (s.split(":") for s in spans.split(",") if s)), reverse=True)
    edge = len(text)
    for a, b, kind in cuts:
        if b <= edge:
            text, edge = f"{text[:a]}<{kind}>{text[b:]}", a
    return text
