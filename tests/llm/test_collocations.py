"""Collocations against a brute-force count of every phrase."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark.llm import collocations


def brute_force(rows, longest, least, drop_pct, top):
    counts, totals, result = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", folded):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(zip(*[words[i:] for i in range(n)]))
    for lang, of in counts.items():
        candidates = {p: a for p, a in of.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            longer = [n for q, n in candidates.items() if len(q) > len(p)
                      and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if not any(100 * n >= drop_pct * a for n in longer):
                cuts = [(10**6 * a * a // (of[p[:k]] * of[p[k:]]), k, of[p[:k]], of[p[k:]]) for k in range(1, len(p))]
                score, _, left, right = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return Counter(result)


@pytest.fixture(scope="module")
def docs(spark):
    r = random.Random(2)
    words = "the of a river mill bank Old old señor <s> ' x1 \x01 — ré".split()
    text = lambda n: "".join(r.choice(words) + r.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\r\n", " \x1c "]) for _ in range(n))
    passage = text(300)
    rows = [("en", None), ("en", ""), (None, " \t "), ("en", ".,;"), (None, "und words " * 30), ("x\ny\tz", "odd lang " * 12)]
    rows += [("en", passage)] * 12 + [("fr", passage.upper())] * 11 + [("en", "again " * 500), ("en", "no mark " * 2000)]
    rows += [(r.choice(["en", "fr", None]), text(r.randrange(1, 200))) for _ in range(80)]
    df = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, lang string, text string")
    return df.withColumns({k: F.lit(9) for k in ("n", "part", "words", "phrase", "size")}).repartition(3)


@pytest.mark.parametrize("longest, least, drop_pct, top", [(3, 10, 50, 2000), (4, 3, 90, 40), (2, 2, 50, 5)])
def test_collocations(docs, longest, least, drop_pct, top):
    want = brute_force([tuple(r) for r in docs.select("lang", "text").collect()], longest, least, drop_pct, top)
    got = collocations.mine_collocations(docs, longest, least, drop_pct, top).collect()
    assert Counter(map(tuple, got)) == want


def test_no_texts(docs):
    assert collocations.mine_collocations(docs.where("false")).collect() == []
    assert collocations.mine_collocations(docs.where("text is null")).collect() == []
