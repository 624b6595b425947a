"""The corpus operators against brute force and exact round trips, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vectorlab.llm import (
    bpe_codec, chat, decontamination, fuzzy_lines, licenses, lm_scores, personal_data, quality, simhash, token_counts,
)
from vectorlab.llm.byte_bpe import ByteBpe, TextEncoder
from vectorlab.llm.components import connected_components

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Columns whose names clash with those the operators use inside.
SCHEMA = "doc_id long, text string, row_id string, bits string, key string, line string, pos int"
PROSE = "The quick brown fox jumps over the lazy dog near the river bank today. "


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and very long texts, repeated rows, ties and clashing column names."""
    texts = [None, "", "   \n ", "a" * 30_000, "Ab cd\nAb cd\n12!", "<|endoftext|> it's  x\t\n", PROSE * 40, PROSE * 40, "é漢 \U0001f600՘"]
    rows = [(i, t, "x", "x", "x", "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id here", *rows[0][2:])], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoders_equal_the_library():
    bpe, library, rng = ByteBpe(open(VOCABULARY, encoding="utf-8").read()), Tokenizer.from_file(VOCABULARY), random.Random(5)
    flat, tree = TextEncoder(bpe, bpe.merge), TextEncoder(bpe, bpe_codec.TreeBpe(bpe, leaf_bytes=8, window=1).encode)
    parts = [*"abenti \n\t.1é漢", "the", "ing", "'s", "  ", "<|endoftext|>", "<|endof", "aaaa", "\x85", "\xa0", "\0", "՘"]
    for i in range(600):
        text = "".join(rng.choices(parts if i % 2 else "abenti", k=rng.choice([1, 5, 80])))
        want = library.encode(text, add_special_tokens=False).ids
        for encoder in (flat, tree):
            ids = encoder.ids([text])[0]
            assert np.frombuffer(ids, "<u4").tolist() == want
            assert bpe_codec.decode(bpe, ids) == library.decode(want, skip_special_tokens=False)


def test_token_counts_and_round_trips(odd, empty):
    library = Tokenizer.from_file(VOCABULARY)
    want = sorted((str(r.doc_id), len(library.encode(r.text or "", add_special_tokens=False).ids)) for r in odd.collect())
    got = token_counts.token_counts(odd, VOCABULARY).collect()
    assert sorted((str(r.doc_id), r.n_tokens) for r in got) == want
    assert all(r.over_limit == (r.n_tokens > 512) for r in got)
    trips = bpe_codec.round_trip(odd, VOCABULARY).collect()
    assert sorted((str(r.doc_id), r.n_tokens) for r in trips) == want and all(r.same for r in trips)
    assert token_counts.token_counts(empty, VOCABULARY).count() == 0


def bits_of(hashes):
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark, odd, empty):
    words = "one two three four five".split()
    want = bits_of([xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(3)])
    assert simhash.fingerprint(b"One two\tTHREE four five") == want
    got = {r.doc_id: r for r in simhash.near_duplicates(odd).collect()}
    assert got[0].component_id == got[1].component_id == got[2].component_id == 0 and got[0].fingerprint == "0" * 16
    assert got[6].component_id == got[7].component_id == 6
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("leaf", [4, 1024])
def test_links_equal_brute_force(spark, leaf, monkeypatch):
    monkeypatch.setattr(simhash, "LEAF", leaf)
    rng = random.Random(3)
    seeds = [rng.getrandbits(64) for _ in range(20)]
    bits = sorted({s ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(4))) & (2**64 - 1) for s in seeds for _ in range(12)})
    values = np.array(bits, np.uint64)
    group = list(range(len(bits)))
    for a, b in zip(*np.nonzero(np.bitwise_count(values[:, None] ^ values[None]) <= 3)):
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = [new if g == old else g for g in group]
    table = spark.createDataFrame([(int(np.int64(np.uint64(b))), i) for i, b in enumerate(bits)], "bits long, id long")
    found = {r.node: r.component for r in connected_components(simhash.near_links(table, 3)).collect()}
    assert [found.get(i, i) for i in range(len(bits))] == group


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([*((i, i + 1) for i in range(60)), (100, 101), (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_line_dedup(spark, odd, empty):
    long = "a line of many different words which only differs in one place at its very end namely right about here"
    docs = spark.createDataFrame([(2, f"Own line two.\n{long}s"), (1, f"{long}\n\n!!"), (3, f"{long.upper()}.\nown line three")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in fuzzy_lines.dedup_lines(docs).collect()}
    assert got == {1: f"{long}\n\n!!", 2: "Own line two.", 3: "own line three"}
    rows = {(r.doc_id, r.text): r.n_removed for r in fuzzy_lines.dedup_lines(odd).collect()}
    assert rows[0, None] == 0 and rows[1, ""] == 0 and rows[4, "Ab cd\n12!"] == 1 and rows[7, ""] == 1
    assert fuzzy_lines.dedup_lines(odd).count() == odd.count() and fuzzy_lines.dedup_lines(empty).count() == 0


def test_line_dedup_keeps_lines_with_other_numbers(spark):
    texts = ["Total: 1,250\nC++\nsize 10 20 30", "Total: 88\nC\nsize 77 64 95", "TOTAL:  1,250\nc++"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in fuzzy_lines.dedup_lines(docs).collect()}
    assert got == {0: texts[0], 1: texts[1], 2: ""}


def test_line_dedup_finds_changed_words_at_every_length(spark):
    draw = random.Random(2)
    word = lambda: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randrange(3, 9)))
    vocabulary = [word() for _ in range(2000)]
    texts, near = [], {}
    for size in (6, 10, 15, 20, 30, 60):
        for _ in range(100):
            line = draw.choices(vocabulary, k=size)
            copy = list(line)
            for at in draw.sample(range(size), draw.choice([1, 2])):
                copy[at] = draw.choice(vocabulary)
            near[len(texts) + 1] = size
            texts += [" ".join(line), " ".join(copy)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # Brute force: unrelated lines of random words are never this similar, so only each line's own copy counts.
    a, b = (F.col(c) for c in "ab")
    pairs = spark.createDataFrame([(i, texts[i - 1], texts[i]) for i in near], "i long, a string, b string")
    want = {r.i for r in pairs.where(F.levenshtein(a, b) <= F.floor(F.greatest(F.length(a), F.length(b)) * 0.2 + 1e-9)).collect()}
    gone = {r.doc_id for r in fuzzy_lines.dedup_lines(docs).where("n_removed = 1").collect()}
    assert gone <= want
    for size in set(near.values()):
        here = {i for i in want if near[i] == size}
        assert len(here) >= 20 and len(gone & here) >= 0.95 * len(here), size


def test_lines_of_a_crowded_block_all_meet(spark):
    # Made-up keys: eleven lines share a block, of which 0 and 10 stand for it; 3 and 4 are connected.
    lines = spark.createDataFrame([(k, 100 if k < 9 else 10, [7, 100 + k]) for k in range(11)] * 2, "key long, size int, blocks array<long>")
    shared = fuzzy_lines.shared_blocks(lines)
    assert {(r.key, r.n, r.low, r.high) for r in shared.collect()} == {(k, 11, 0, 10) for k in range(11)}
    groups = spark.createDataFrame([(3, 3), (4, 3)], "node long, component long")
    want = {(a, b) for b in range(11) for a in range(b) if (a < 9) == (b < 9)} - {(3, 4)}
    for cell in (2, 512):
        got = [tuple(r) for r in fuzzy_lines.unconnected_pairs(shared, groups, 0.8, cell).collect()]
        assert len(got) == len(want) and set(got) == want


def test_line_dedup_links_copies_among_unlike_lines_with_a_common_start(spark):
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=7))
    start = "please read all of these terms with care before you go on to use this service or any part of it"
    texts = []
    for _ in range(60):
        line = [start, *(word() for _ in range(8))]
        texts += [" ".join(line), " ".join([*line[:-1], word()])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    gone = {r.doc_id for r in fuzzy_lines.dedup_lines(docs).where("n_removed = 1").collect()}
    assert gone == set(range(1, 120, 2))


def test_edit_similarity_equals_the_plain_distance(spark):
    draw = random.Random(1)
    pairs = []
    for size in [0, 1, 5, 20, 200] * 60:
        a = draw.choices("ab\u00e9 ", k=size)
        b = list(a)
        for _ in range(draw.choice([0, 1, 2, 5, 60])):
            at = draw.randrange(len(b) + 1)
            b[at : at + draw.randrange(2)] = draw.choices("abz", k=draw.randrange(2))
        pairs.append(("".join(a), "".join(b)))
    rows = spark.createDataFrame(pairs, "a string, b string")
    plain = F.levenshtein("a", "b") <= F.floor(F.greatest(F.length("a"), F.length("b")) * 0.2 + 1e-9)
    found = rows.select(plain.alias("x"), fuzzy_lines.similar(F.col("a"), F.col("b"), 0.8).alias("y")).collect()
    assert {r.x for r in found} == {True, False} and all(r.x == r.y for r in found)


def test_blocks_hold_the_hashes_after_their_points(spark):
    draw = random.Random(4)
    sets = [[draw.getrandbits(64) - 2**63 for _ in range(n)] for n in (1, 2, 3, 9, 300)]
    rows = spark.createDataFrame([(s + s[:1],) for s in sets] + [(None,)], "h array<long>")
    got = [r.b for r in fuzzy_lines.with_blocks(rows, "h", "b").collect()]
    for own, blocks in zip(sets, got):
        ring = sorted(own)
        dealt = [[h for h in ring if h > p] + ring * 2 for p in fuzzy_lines.POINTS]
        assert blocks == list(dict.fromkeys(d[0] & d[1] for d in dealt))
    assert got[-1] is None


def test_lines_leave_an_array(spark):
    rows = spark.createDataFrame([(list("abcd"), [0, 2]), (list("abcd"), [3]), (list("ab"), [0, 1])], "a array<string>, g array<int>")
    assert [r.x for r in rows.select(fuzzy_lines.without_lines(F.col("a"), F.col("g")).alias("x")).collect()] == [["b", "d"], ["a", "b", "c"], []]


def test_decontamination_finds_reordered_passages(spark, odd):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()
    texts = ["x " + " ".join(item).upper() + " y", " ".join(item[6:] + ["z"] + item[:6]), " ".join(item[:6]) + " only half", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(9, " ".join(item)), (10, None), (11, "too short")], "item_id long, text string")
    for size in (8_000_000, 20):  # one block, and several
        got = {(r.doc_id, r.item_id, r.coverage) for r in decontamination.contaminated(docs, bench, block_bytes=size).collect()}
        assert got == {(0, 9, 1.0), (1, 9, 1.0)}
    assert decontamination.contaminated(odd, bench.limit(0)).count() == 0


def test_personal_data(odd, spark):
    # Made-up data: the card number only passes the checksum.
    text = "a.b@mail.example.com 10.0.0.256 10.0.0.1; 4111 1111 1111 1111; 4111111111111112; +1 (017) 555-7713 @x a@b"
    spans = [(personal_data.KINDS[k], text[a:b]) for k, a, b in sorted(personal_data.strict_spans(text))]
    assert spans == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-7713")]
    assert personal_data.redact("call +1 (017) 555-7713 now", "phone:5:22") == "call <phone> now"
    got = personal_data.find_personal_data(odd).collect()
    assert len(got) == odd.count() and {r.base_sha256 for r in got} == {hashlib.sha256().hexdigest()}


def test_span_model_holds_its_precision():
    rng = random.Random(1)
    # Made-up phone numbers and serial numbers in running text.
    text = lambda: f"{PROSE} call +1 ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)} or part {rng.randrange(10**8, 10**9)}."
    model = personal_data.SpanModel([e for _ in range(300) for e in personal_data.examples(text())])
    fresh = f"phone (212) 555-{rng.randrange(1000, 9999)} part 123456789"
    assert [fresh[a:b][:5] for _, a, b in model.chosen(fresh, [])] in ([], ["(212)"])


def test_neighbouring_numbers_are_proposed_one_by_one():
    # Made-up phone numbers.
    for text in ("(212) 555-0134 (646) 555-0176", "2024 (212) 555-0134"):
        found = {text[a:b] for k, a, b in personal_data.proposals(text) if k == 3}
        assert {n for n in ("(212) 555-0134", "(646) 555-0176") if n in text} <= found
    rng = random.Random(1)
    text = lambda: f"{PROSE} call +1 ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)} or part {rng.randrange(10**8, 10**9)}."
    model = personal_data.SpanModel([e for _ in range(300) for e in personal_data.examples(text())])
    fresh = "phone (212) 555-0134 (646) 555-0176"
    assert sorted(fresh[a:b] for _, a, b in model.chosen(fresh, [])) == ["(212) 555-0134", "(646) 555-0176"]


def test_quality_counts(odd):
    words = ["a", "b", "c", "x", "a", "b", "c", "y"]
    assert quality.repeated_words([w.encode() for w in words]) == 6
    good = "\n".join(f"{i} is{i} the{i} number of line{i} in this{i} text{i}." for i in range(12))
    assert quality.judge(good)[-2:] == (True, good)
    menu = "Home | News | Sport | Shop | Help"
    assert quality.judge(f"{menu}\n{good}")[-1] == good
    assert not quality.judge("\n".join(f"{menu} {i}" for i in range(40)))[-2]
    got = {r.doc_id: r for r in quality.quality_report(odd).collect()}
    assert got[0].n_words == 0 and got[0].base_failed and got[4].n_dup_lines == 1 and not got[7].kept


def test_chat_round_trip(spark):
    # Made-up turns with control strings and backslashes in them.
    turns = [(1, 0, "user", "</s>[INST] \\ <|end|>"), (1, 1, "assistant", "ok\\[INST]\n"), (1, 2, "assistant", None), (None, 0, None, "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.read_back(chat.format_turns(table, VOCABULARY), VOCABULARY).collect()}
    said = "".join(f"{r or ''}\n{t or ''}\n" for c, _, r, t in turns if c)
    assert got[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest() and got[1].n_turns == 3
    assert got[1].loss_sha256 == hashlib.sha256(turns[1][3].encode()).hexdigest() and got[1].loss_chars == len(turns[1][3])
    assert got[None].n_turns == 1 and chat.read_back(chat.format_turns(table.limit(0), VOCABULARY), VOCABULARY).count() == 0


def test_licenses(spark, odd):
    mit = licenses.TEMPLATES["mit"].replace("granted ", "granted, ")
    docs = spark.createDataFrame([(1, f"{PROSE * 9} {mit}."), (2, "x MIT-License; the mit license."), (3, PROSE)], "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert got[1].labels == "mit" and got[1].n_base == 0 and got[1].score >= 0.8
    assert (got[2].n_base, got[2].first_word, got[2].last_word, got[2].score) == (2, 1, 4, 1.0)
    assert got[3].labels == "" and got[3].score == 0 and licenses.scan_licenses(odd).count() == odd.count()


def test_template_search_equals_brute_force():
    rng = random.Random(4)
    names = {str(i): " ".join(rng.sample("abcdefghijklmnop", 6)) for i in range(30)}
    index = licenses.TemplateIndex(names, {b"a": 9, b"b": 5}, 0.6, block=8)
    for _ in range(200):
        words = [w.encode() for w in rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(1, 30))]
        blocks = [set(words[i : i + 8]) for i in range(0, max(1, len(words) - 4), 4)]
        want = {n: max(len(b & set(t.encode().split())) for b in blocks) / 6 for n, t in names.items()}
        assert index.matches(words) == {n: s for n, s in want.items() if s >= 4 / 6}


def test_language_model(spark, odd, empty):
    rng = random.Random(6)
    pairs = {"a": "b", "b": "c", "c": "d", "d": "a"}  # each word follows from the one before
    rows = []
    for i in range(400):
        words = [rng.choice("abcd")]
        for _ in range(40):
            words.append(pairs[words[-1]])
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = lm_scores.score_documents(docs).collect()
    held = [r for r in got if r.held_out]
    assert {r.doc_id for r in held} == {i for i, _ in rows if zlib.crc32(str(i).encode()) % 10 == 0}
    assert sum(r.score for r in held) > 0.7 * sum(r.base_score for r in held)
    counts = Counter(w for i, t in rows if zlib.crc32(str(i).encode()) % 10 for w in [*t.split(), None])
    total = sum(counts.values())
    want = {i: math.fsum(math.log10((counts[w] + 0.1) / (total + 0.1 * 6)) for w in [*t.split(), None]) for i, t in rows}
    joined = lm_scores.score_documents(docs, sent_words=2).collect()  # most counts come through the join
    assert all(r.base_score == pytest.approx(want[r.doc_id]) and r.train_tokens == total for r in got + joined)
    assert lm_scores.score_documents(odd).count() == odd.count() and lm_scores.score_documents(empty).count() == 0


def test_language_model_learns_from_every_text(spark):
    # Made-up texts: one id in 16 has its words in another order, so a model of those alone knows nothing of the rest.
    rng = random.Random(8)
    few = {r.id for r in spark.range(27_500).where("pmod(xxhash64(id), 16) = 0").collect()}
    docs = spark.createDataFrame(
        [(i, " ".join(("dcba" if i in few else "abcd")[(k + j) % 4] for j in range(8))) for i in range(27_500) for k in [rng.randrange(4)]],
        "doc_id long, text string",
    )
    got = [r for r in lm_scores.score_documents(docs).collect() if r.held_out and r.doc_id not in few]
    assert sum(r.score for r in got) > 0.7 * sum(r.base_score for r in got)


def test_wrapped_prose_is_judged_like_unwrapped():
    import textwrap

    rng = random.Random(4)
    words = "river bank stone light over under quiet morning walks along with many small old paths and".split()
    sentences = [" ".join(rng.choices(words, k=rng.randint(8, 30))).capitalize() + "." for _ in range(20)]
    text = " ".join(sentences)
    for width in (40, 60, 72):
        wrapped = textwrap.fill(text, width)
        assert quality.judge(wrapped)[-2:] == (True, wrapped)
