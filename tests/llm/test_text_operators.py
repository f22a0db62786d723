"""Operators on texts against brute-force versions, with odd rows in every table."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import (decontamination, line_rules, packing, quality, secret_scan, similarity, token_counts,
                          toxicity)
from tidemark.llm.corpus import map_arrow, read_vocabulary

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
WORDS = "the river runs past old mills and quiet farms toward a cold grey sea where boats wait for spring".split()
# Columns whose names clash with those that the operators use inside.
EXTRA = {"n": 1, "id": 2, "label": 3, "score": 4, "length": 5, "block": 6, "a": 7}


def words(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(40)) * r.randrange(2) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = words(1, 60)
    rows = [None, "", " ", "\n", "one", "two words", base, base, base.upper(), base + " end", words(2, 40),
            "It's a café — don't stop!!  ½ x² ▁ ok <|endoftext|>\r\n\ttabs", "über größe ÇA λόγος 你好 ́x 🙂",
            words(3, 9000), "a" * 5000, "1 2 3 " * 30, words(1, 30) + " " + words(4, 30)]
    return {i: t for i, t in enumerate(rows)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    return df.withColumns({k: F.lit(v) for k, v in EXTRA.items()}).repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def test_packed_ids_and_places(docs, texts, nothing):
    from tokenizers import Tokenizer
    vocabulary = read_vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(vocabulary.decode())
    rows = packing.pack_documents(docs, vocabulary, capacity=512, with_ids=True).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(got.setdefault(r.doc_id, [])) and r.length == len(r.ids) <= 512
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        got[r.doc_id] += r.ids
    assert got == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in texts.items()}
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 512
    assert len(ends) <= -(-sum(ends.values()) // 512) + 1
    assert packing.pack_documents(nothing, vocabulary).collect() == []


def test_bins_are_as_full_as_they_can_be():
    chosen = packing.fullest_bin({7: 1, 5: 1, 4: 2, 3: 1}, 15)
    assert chosen[7] == 1 and sum(length * n for length, n in chosen.items()) == 15
    assert packing.fullest_bin({9: 1, 8: 3, 4: 1}, 15) == {9: 1, 4: 1}
    plan = packing.plan_bins({6: 10, 4: 10, 10: 3, 1: 2}, 10)
    assert sum(times for times, _ in plan) == 14


def test_token_counts(docs, texts, nothing):
    model = read_vocabulary("piece_bpe_32k.model")
    processor = token_counts.load_model(model)
    rows = token_counts.count_tokens(docs, model, limit=100).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == {
        i: (len((t or "").encode()), len(processor.encode(t or ""))) for i, t in texts.items()}
    assert all(r.over_limit == (r.n_tokens > 100) for r in rows)
    assert token_counts.count_tokens(nothing, model).collect() == []


def brute_hits(text, phrases):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, items = set(), set()
    for item, phrase in phrases:
        for i in range(len(found) - len(phrase) + 1):
            if phrase and found[i:i + len(phrase)] == phrase:
                hit |= set(range(i, i + len(phrase)))
                items.add(item)
    return len(found), len(hit), sorted(items)


def test_benchmark_phrases(spark, docs, texts, nothing):
    items = {7: " ".join(texts[6].split()[5:25]), 8: "two WORDS", 9: None, 10: "...", 11: "never seen anywhere",
             12: " ".join(texts[13].split()[100:112])}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    phrases = []
    for item, text in items.items():
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        phrases += [(str(item), w[i:i + 10]) for i in range(max(1, len(w) - 9))]
    rows = decontamination.contaminated_documents(docs, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in rows} == {
        i: brute_hits(t, phrases) for i, t in texts.items()}
    assert all(sum(s["last"] - s["first"] for s in r.stretches) == r.n_hit for r in rows)
    assert decontamination.contaminated_documents(nothing, benchmark).collect() == []


def test_readers_of_the_word_index_hold_few_segments(spark, monkeypatch):
    """A task reads a row group at once, so a partition's index has several of them."""
    import pyarrow.parquet as pq
    texts = spark.range(12).coalesce(1).select(F.col("id").alias("doc_id"), F.expr(
        "concat_ws(' ', transform(sequence(1, 150000), i -> hex(hash(i, id))))").alias("text"))
    monkeypatch.setattr(decontamination, "find_phrases", lambda index, *rest: index)
    files = decontamination.contaminated_documents(texts, None).inputFiles()
    stored = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in files]
    groups = [m.row_group(i) for m in stored for i in range(m.num_row_groups)]
    assert sum(g.total_byte_size for g in groups) > 30_000_000
    assert max(g.total_byte_size for g in groups) < 25_000_000


def test_python_gets_few_segments_of_the_word_index_at_once(spark):
    """A task holds each batch several times over, so a batch doesn't grow with the partition."""
    import pyarrow as pa
    texts = spark.range(12).coalesce(1).select(F.col("id").alias("doc_id"), F.expr(
        "concat_ws(' ', transform(sequence(1, 150000), i -> hex(hash(i, id))))").alias("text"))
    index = decontamination.stored(decontamination.build_index(texts), "word-index", large_rows=True).coalesce(1)
    sizes = [r.size for r in map_arrow(index, lambda batch: [pa.RecordBatch.from_arrays(
        [pa.array([batch.nbytes])], names=["size"])], "size long").collect()]
    assert sum(sizes) > 30_000_000 and max(sizes) < 12_000_000


def brute_near(text, phrase, tolerance):
    """Whether some start has every word of the phrase within ``tolerance`` of its place."""
    found = decontamination.words_of(text.encode())
    return any(all(w in found[max(0, s + i - tolerance):max(0, s + i + tolerance + 1)] for i, w in enumerate(phrase))
               for s in range(-tolerance, len(found)))


def test_phrases_near_each_other(spark):
    r = random.Random(3)
    texts = {i: " ".join(r.choice("red big boat sails far".split()) for _ in range(r.randrange(1, 9))) for i in range(120)}
    items = {1: "red boat", 2: "boat sails far", 3: "big", 4: "far red big boat"}
    frame = lambda rows, name: spark.createDataFrame(list(rows.items()), f"{name} long, text string")
    index = decontamination.build_index(frame(texts, "doc_id").coalesce(1))
    for tolerance in (0, 1, 2):
        rows = decontamination.find_phrases(index, frame(items, "item_id"), tolerance=tolerance).collect()
        assert {r.doc_id: r.near_ids for r in rows} == {i: [str(k) for k, item in items.items() if brute_near(
            t, decontamination.words_of(item.encode()), tolerance)] for i, t in texts.items()}


def test_benchmark_of_several_tables(spark, docs, texts, monkeypatch):
    w = texts[6].split()
    items = [(k, " ".join(w[k:k + 14])) for k in (0, 4, 18, 40)] + [(None, "two words")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    twice = docs.unionByName(docs)
    found = lambda: sorted(map(str, decontamination.contaminated_documents(twice, benchmark, tolerance=1).collect()))
    at_once = found()
    monkeypatch.setattr(decontamination, "WORDS_PER_BROADCAST", 10)
    assert found() == at_once and len(at_once) == 2 * len(texts)


def brute_components(texts):
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    return {i: (len(s), component[i]) for i, s in sets.items()}


def test_near_duplicates(spark, docs, texts, nothing):
    near = dict(texts)
    for k in range(40):  # a chain of edits, so that ends link only through the middle
        w = words(9, 70).split()
        w[:k] = [f"edit{j}" for j in range(k)]
        near[100 + k] = " ".join(w)
    df = spark.createDataFrame(list(near.items()), "doc_id long, text string").withColumn("n", F.lit(1)).repartition(4)
    rows = similarity.near_duplicates(df).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_components(near)
    assert similarity.near_duplicates(nothing).collect() == []


def test_pairs_are_dropped_by_their_count_only_if_they_cannot_link(spark):
    r = random.Random(11)
    sets = {}
    for i in range(60):  # sets of all sizes, with 60 to 100 % in common within each family of ten
        base = range(i // 10 * 1000, i // 10 * 1000 + r.randrange(3, 80))
        kept = [k for k in base if r.random() > r.choice((0, 0.05, 0.2))]
        sets[i] = set(kept) | {7, 8} | {100_000 + 100 * i + k for k in range(r.randrange(4))}
    df = spark.createDataFrame([(i, len(s), sorted(s)) for i, s in sets.items()], "id long, n long, shingles array<long>")
    pairs = [(a, b) for a in sets for b in sets if a < b]
    left = {tuple(p) for p in similarity.often_enough(spark.createDataFrame(pairs, "a long, b long"), similarity.short_parts(df)).collect()}
    linked = {(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert linked and linked <= left and len(left) < len(pairs) / 4


def test_repeated_rows_in_partitions_of_their_own(spark):
    twice = [(1, words(1, 60)), (2, words(2, 40))] * 2 + [(None, None)] * 4 + [(None, words(k, 30)) for k in range(4, 8)]
    df = spark.createDataFrame(spark.sparkContext.parallelize(twice, 6), "doc_id long, text string")
    got = [(r.doc_id or 0, r.n_shingles) for r in similarity.shared_shingles(df).collect()]
    assert sorted(got) == sorted((i or 0, len(similarity.shingle_set((t or "").encode()))) for i, t in twice)


def test_line_rules(docs, texts, nothing):
    def repeated(w):
        windows = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        return len({i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(5)})

    small = {i: t for i, t in texts.items() if len(t or "") < 6000}
    rows = {r.doc_id: r for r in line_rules.judge_lines(docs, with_text=True).collect()}
    for i, t in small.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), repeated(w))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", t or ""))
        assert not (r.base_failed and r.kept)
    assert rows[6].kept and not rows[0].kept and not rows[15].kept
    assert line_rules.judge_lines(nothing).collect() == []
    assert line_rules.line_fails(b"Home | News | Sport | Contact") == "navigation"
    assert line_rules.line_fails(b"All rights reserved.") == "boilerplate"
    assert line_rules.line_fails(b"The boats wait for spring.") is None


def test_one_licence_line_does_not_count_as_lost(spark):
    prose, licence = "The boats wait for spring in the cold grey sea.", "Licensed under the terms that the authors chose."
    menu = "Home | News | Sport | Contact | Weather | Tides | Maps"
    rows = {1: f"{prose}\n{licence}", 2: f"{prose}\n{licence} {licence}", 3: f"{prose}\n{menu}\n{menu} | Help",
            4: f"{licence} {licence}", 5: f"{prose}\n{licence}\n{licence}\n{licence}"}
    df = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    assert {r.doc_id for r in line_rules.judge_lines(df, max_repeated_pct=100).where("kept").collect()} == {1, 2}


def test_secrets(spark, nothing):
    # All credentials here are made up for this test.
    key = "q7Zp2LxV9mTr4KwB8nYc3HdF"
    rows = {1: "Token: 'abc123' and api_key=xy", 2: "AKIA" + "Q" * 16 + " AKIAQQ", 3: f"use {key} now", 4: None, 5: "",
            6: "id 123e4567-e89b-12d3-a456-426614174000", 7: "unbrokenlettersonlywithoutdigits", 8: "0a" * 12}
    df = spark.createDataFrame(list(rows.items()), "doc_id long, text string").withColumn("n_chars", F.lit(0))
    got = {r.doc_id: r for r in secret_scan.scan_secrets(df).collect()}
    assert got[1].spans == "assign:0:14" and got[1].n_assign == 1
    assert got[1].base_sha256 == hashlib.sha256(b"assign:0:14").hexdigest()
    assert got[2].n_access == 1 and got[8].n_hex == 1
    assert got[3].spans.startswith("entropy:4:")
    assert all(got[i].spans == "" for i in (4, 5, 6, 7))
    clean = {r.doc_id: r.text for r in secret_scan.redact_documents(df).collect()}
    assert clean[1] == "[secret]' and api_key=xy" and clean[4] is None and clean[7] == rows[7] and key not in clean[3]
    assert secret_scan.scan_secrets(nothing).collect() == []


def test_secrets_behind_names():
    # All credentials here are made up for this test.
    allowed = re.compile("|".join(f"(?:{a})" for a in secret_scan.ALLOWED))
    r = random.Random(7)
    for name in ("key=", "SIGNING_KEY=", "session-", "/v1/keys/", "0x", "a=b="):
        for digits, n in (("0123456789ABCDEF", 32), ("0123456789ABCDEF", 64), ("0123456789abcdef", 23)):
            key = "".join(r.choice(digits) for _ in range(n))
            text = f"set {name}{key} now"
            clean = secret_scan.redact(text, sum(secret_scan.find_secrets(text, allowed), []))
            assert not any(key[i:i + 4] in clean for i in range(n - 3)), text
    for text in ("id=123e4567-e89b-12d3-a456-426614174000",
                 "integrity=sha256-q7Zp2LxV9mTr4KwB8nYc3HdFq7Zp2LxV9mTr4KwB8nY=", "see=the-river-runs-past-12-old-mills"):
        assert secret_scan.find_secrets(text, allowed)[1] == []
    # A value shorter than a window is found together with its name.
    assert secret_scan.find_secrets("sig=Zx8Qw7Lp2Vt9Rk4Mb", allowed)[1]


def test_window_entropy_matches_its_definition():
    text = words(5, 20).replace(" ", "")
    for threshold in (2.5, 3.0, 3.5):
        covered = set()
        for i in range(len(text) - 19):
            part = text[i:i + 20]
            shares = np.array([part.count(c) / 20 for c in set(part)])
            if -(shares * np.log2(shares)).sum() >= threshold:
                covered |= set(range(i, i + 20))
        spans = secret_scan.random_spans(text, threshold)
        assert covered == {k for a, b in spans for k in range(a, b)}


def labelled(spark, make, column):
    rows = [(i, make(i, i % 3 == 0), int(i % 3 == 0)) for i in range(900)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(5000, None)], f"doc_id long, {column} int")
    return docs, labels, {i: y for i, _, y in rows if zlib.crc32(str(i).encode()) % 5 == 0}


def test_quality_on_held_out_documents(spark, docs, nothing):
    train, labels, held = labelled(spark, lambda i, good: words(i, 50) if good else " | ".join(
        words(i, 30).split()), "quality")
    weights = quality.fit_quality(train, labels)
    scores = {r.doc_id: r.score for r in quality.score_quality(train, weights).collect()}
    assert np.mean([(scores[i] >= 0.5) == y for i, y in held.items()]) > 0.97
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, weights).collect())
    untrained = quality.fit_quality(nothing, labels)
    assert {r.score for r in quality.score_quality(docs, untrained).collect()} == {0.5}


def test_toxicity_on_held_out_documents(spark, docs, nothing):
    # The insults are invented words.
    train, labels, held = labelled(spark, lambda i, bad: words(i, 30) + (
        f". You {words(i, 1)} grumpf{'aeiou'[i % 5]}x. " if bad else ". ") + words(i + 7, 9), "toxic")
    model = toxicity.fit_toxicity(train, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(train, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == y for i, y in held.items()]) > 0.97
    assert all(0 <= r.score < 0.5 for r in toxicity.score_toxicity(docs, model).collect())
    assert toxicity.fit_toxicity(nothing, labels) is not None


def test_grammar_weighs_clauses():
    grammar = toxicity.build_grammar()
    weight = lambda *symbols: toxicity.clause_weight([(s, 1.0) for s in symbols], grammar)
    assert weight("violence") == 0 and weight("intent", "violence") > 1
    assert weight("target", "insult") > weight("insult") > weight("report", "insult") > weight("negation", "insult")


def test_alphabets_are_no_secrets_but_keys_with_a_stretch_of_one_are():
    # Made-up keys.
    allowed = re.compile("|".join(f"(?:{a})" for a in secret_scan.ALLOWED))
    find = lambda text: secret_scan.find_secrets("see " + text + " here", allowed)[1]
    assert find("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/") == []
    for key in ("q8Zt0123456789Xv3LkPw7RnB2", "Rk3abcdefghijT9wQz71LmX0pV5"):
        assert [(start, end) for start, _, _, end in find(key)] == [(4, 4 + len(key))]


def test_components_grow_with_further_links(spark):
    frame = lambda pairs: spark.createDataFrame(pairs, "a long, b long")
    chain = [(i, i + 1) for i in range(10, 30)]
    known = similarity.components(frame(chain + [(40, 41), (41, 40), (50, 51), (52, 50)]))
    first = {**{i: 10 for i in range(10, 31)}, 40: 40, 41: 40, 50: 50, 51: 50, 52: 50}
    assert dict(map(tuple, known.collect())) == first
    assert similarity.joined_further(known, frame([])).count() == len(first)
    more = similarity.joined_further(known, frame([(30, 41), (60, 52), (5, 60), (70, 71)]))
    assert sorted(map(tuple, more.collect())) == sorted(
        {**first, 40: 10, 41: 10, **{i: 5 for i in (5, 50, 51, 52, 60)}, 70: 70, 71: 70}.items())
