"""BPE encoding and token alignment against the tokenizer libraries and brute-force versions."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import alignment, bpe
from tidemark.llm.corpus import read_vocabulary

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
WORDS = "the river runs past old mills and quiet farms don't it's thndwhha ouoleaiaux Éauxque 12th x".split()
TEXTS = [None, "", " ", "\n", "a", "  two  spaces ", "tab\t then\t\n line\r\nend\t", "It's a café — don't stop!! ½ x²",
         "<|endoftext|> and<|startoftext|><s> are plain or special", "ıİ Ɓɓ ŉ ΣΑΣ 你好 ́x 🙂 \x00\x1c\x85\xa0b",
         "▁ the model's own mark", "a" * 3000, "!?" * 900, "''s 'll 'LL ,'s", "same text twice", "same text twice",
         " ".join(random.Random(5).choices(WORDS, k=4000))]
# Columns whose names clash with those that the operators use inside.
EXTRA = {"row": 1, "block": 2, "pair": 3, "n": 4, "ids": 5, "words": 6}


@pytest.fixture(scope="module")
def docs(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)) + [(3, TEXTS[7]), (None, "no id")], "doc_id long, text string")
    return df.withColumns({k: F.lit(v) for k, v in EXTRA.items()}).repartition(3)


def test_encoding_and_decoding_equal_the_library(docs):
    from tokenizers import Tokenizer
    vocabulary = read_vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(vocabulary.decode())
    encoded = bpe.encode_documents(docs, vocabulary)
    want = Counter()
    for row in docs.select("doc_id", "text").collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        want[row.doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
             hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()] += 1
    assert Counter(map(tuple, bpe.round_trip_digests(encoded, vocabulary).collect())) == want
    assert bpe.round_trip_digests(encoded.where("false"), vocabulary).collect() == []


def test_speculation_never_differs_from_exact_merging():
    encoder = bpe.SpeculativeEncoder(read_vocabulary("word_bpe_49k.json"), cache_bytes=10_000)
    r = random.Random(3)
    words = sorted({"".join(r.choices("abehintx!", k=r.randrange(1, 15))) for _ in range(20_000)})
    exact = [[t.id for t in encoder.tokenizer.model.tokenize(w)] for w in words]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode_words(words)] == exact
    first = encoder.encode(["the same words", "after the cache was emptied " + " ".join(words[:500])])
    assert encoder.encode(["the same words"]) == first[:1]


def test_compatible_neighbours_on_a_small_vocabulary():
    tokens = {t: i for i, t in enumerate(["a", "b", "c", "ab", "bc", "aa", "abc"])}
    tables = bpe.MergeTables(tokens, ["a b", "b c", "a a", "ab c"])
    pair = lambda x, y: bool(tables.compatible(np.array([tokens[x]]), np.array([tokens[y]]))[0])
    assert not pair("a", "b") and not pair("ab", "c") and not pair("a", "bc") and not pair("aa", "b")
    assert pair("b", "a") and pair("ab", "ab") and pair("aa", "a") and not pair("a", "aa")


def brute_alignments(both, texts):
    """Rows as the operator returns them, from whole encodings and every pair of tokens in a group."""
    cut = []
    for text in texts:
        a = both.a.encode(" " + text, add_special_tokens=False).ids if text else []
        b = both.b.encode(text) if text else []
        pieces = [[both.bytes_a[i] for i in a], [both.bytes_b[i] for i in b]]
        if not text or any(b"".join(p) != (" " + text).encode() for p in pieces):
            cut.append(([], [], []))
            continue
        ends = [np.cumsum([len(x) for x in p]).tolist() for p in pieces]
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            x, y = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append(",".join(map(str, a[i:x])) + "|" + ",".join(map(str, b[j:y])))
            links += [(a[p], b[q]) for p in range(i, x) for q in range(j, y)
                      if max(ends[0][p] - len(pieces[0][p]), ends[1][q] - len(pieces[1][q])) < min(ends[0][p], ends[1][q])]
            i, j = x, y
        cut.append((a, b, groups, links))
    counts = Counter(pair for c in cut if len(c) == 4 for pair in set(c[3]))
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(n, highest.get(a, 0))
    for a, b, groups, *links in cut:
        links = links[0] if links else []
        yield (len(a), len(b), len(groups), len(links), sum(counts[p] == highest[p[0]] for p in links),
               sum(counts[p] for p in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")


def test_alignment(docs):
    files = read_vocabulary("byte_bpe_50k.json"), read_vocabulary("piece_bpe_32k.model")
    rows = docs.select("doc_id", "text").collect()
    want = Counter((r.doc_id, *found) for r, found in zip(rows, brute_alignments(
        alignment.TokenizerPair(*files), [r.text for r in rows])))
    assert Counter(map(tuple, alignment.align_tokens(docs, *files).collect())) == want
    assert alignment.align_tokens(docs.where("false"), *files).collect() == []
    untokenized = docs.where("text is null or text = ''")
    assert all(r.n_links == r.count_sum == 0 for r in alignment.align_tokens(untokenized, *files).collect())


def test_common_ends_of_random_cuts():
    r = random.Random(1)
    for n in [1, 2, 3, 10, 200, 2000] * 10:
        kept = r.choice([0.2, 0.9, 0.999])
        a, b = ([e for e in range(1, n) if r.random() < kept] + [n] for _ in range(2))
        common = sorted(set(a) & set(b))
        got = alignment.group_ends(a, b)
        assert got[0].tolist() == [a.index(e) + 1 for e in common]
        assert got[1].tolist() == [b.index(e) + 1 for e in common]
