"""Toxicity scores from a weighted finite-state grammar over clauses.

Words map to symbols: insult, violence, intent ("will"), target ("you"), negation and report
("said"). Five transducers read a clause's symbols and are composed into one machine: violence counts
only as a threat, after intent; a target makes an insult or threat directed; a negation or a report
before it weakens it. A clause weighs as much as the readings that the machine emits, and the
document's score rises with the weight of its clauses.

Which words insult is learned from labelled documents: words, and word beginnings, that appear far
more often in toxic texts. Support counts the different words before them, so a passage copied into
many documents counts once.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import blocks, map_arrow, once, read_corpus
from tidemark.llm.labelled import is_held_out, training_sample

TRAINING_ROWS = 8_000  # bound of the labelled sample that the lexicon is learned from
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE = re.compile(r"[.!?;:\n]+")
CACHE_ENTRIES = 500_000

# Words with a fixed role in the grammar, in the corpus's four languages.
ROLES = {
    "violence": "kill hurt destroy shoot stab beat töten schlagen tuer frapper matar golpear",
    "intent": "will gonna shall werde werden vais allons voy vamos",
    "target": "you your u he she they them du dich euch ihr tu toi vous tú usted ustedes",
    "negation": "not never no isn't aren't don't nicht nie kein pas jamais nunca",
    "report": "said says called wrote quoted claims sagte nannte dit écrit dijo llamó",
}
# Each transducer: (state, symbol) -> (next state, emitted symbol). Other pairs keep the state and
# pass the symbol on. Marks after "+" stay with the symbol from one transducer to the next.
THREAT = {(0, "intent"): (1, None), (1, "violence"): (0, "threat"), (0, "violence"): (0, None)}
DIRECTED = {(0, "target"): (1, None), (1, "target"): (1, None), (1, "insult"): (1, "insult+directed"),
            (1, "threat"): (1, "threat+directed")}
WEAKENED = ["insult", "threat", "insult+directed", "threat+directed"]
NEGATED = {(0, "negation"): (1, None), (1, "negation"): (0, None)} | {(1, s): (0, s + "+negated") for s in WEAKENED}
REPORTED = {(0, "report"): (1, None)} | {
    (1, s + mark): (1, s + mark + "+reported") for s in WEAKENED for mark in ("", "+negated")}
FACTORS = {"threat": 1.2, "directed": 1.3, "negated": 0.6, "reported": 0.7}


def compose(first: dict, second: dict, symbols: set[str]) -> dict:
    """One transducer that does what ``first`` and then ``second`` do to ``symbols``."""
    table, todo, seen = {}, [(0, 0)], {(0, 0): 0}
    while todo:
        a, b = todo.pop()
        for symbol in symbols:
            next_a, out = first.get((a, symbol), (a, symbol))
            next_b, out = second.get((b, out), (b, out)) if out else (b, None)
            if (next_a, next_b) not in seen:
                seen[next_a, next_b] = len(seen)
                todo.append((next_a, next_b))
            table[seen[a, b], symbol] = (seen[next_a, next_b], out)
    return table


def build_grammar() -> dict:
    symbols = {"insult", *ROLES}
    grammar: dict = {}
    for transducer in (THREAT, DIRECTED, NEGATED, REPORTED):
        grammar = compose(grammar, transducer, symbols)
    return grammar


def clause_weight(words: list[tuple[str, float]], grammar: dict) -> float:
    """Weight of a clause given as (symbol, weight of the word)."""
    state, total = 0, 0.0
    for symbol, weight in words:
        state, out = grammar.get((state, symbol), (state, None))
        if out and out.split("+")[0] in ("insult", "threat"):
            total += weight * math.prod(FACTORS.get(mark, 1.0) for mark in out.split("+"))
    return total


def entries(word: str) -> list[str]:
    """The lexicon entries that may match a word, the most specific first.

    These are the whole word, marked with "$", and its proper beginnings of 4 to 9 letters.
    """
    return [word + "$", *(word[:n] for n in range(min(9, len(word) - 1), 3, -1))]


def learn_lexicon(rows: list[tuple[str, int]], least_support: int = 6) -> dict[str, float]:
    """Entries seen often enough in toxic texts, with their log-odds weight (negative: speaks against)."""
    def contexts(texts, known=None):
        found, memo = defaultdict(set), {}
        for text in texts:
            before = ""
            for word in WORD.findall(text.lower()):
                if word not in memo:
                    memo[word] = [e for e in entries(word) if known is None or e in known]
                for entry in memo[word]:
                    found[entry].add(hash(before))
                before = word
        return {entry: len(c) for entry, c in found.items()}

    toxic, clean = [t for t, y in rows if y], [t for t, y in rows if not y]
    inside = {e: n for e, n in contexts(toxic).items() if n >= least_support}
    outside = contexts(clean, inside)
    share = math.log(max(1, sum(map(len, clean))) / max(1, sum(map(len, toxic))))
    return {e: math.log((n + 0.5) / (outside.get(e, 0) + 0.5)) + share for e, n in inside.items()}


class Scorer:
    """Scores texts with a lexicon; keeps the symbol of each distinct word it has met."""

    def __init__(self, lexicon: dict[str, float], midpoint: float = 1.5, least_weight: float = 2.5):
        self.lexicon, self.midpoint, self.least_weight = lexicon, midpoint, least_weight
        self.grammar = build_grammar()
        self.roles = {w: role for role, words in ROLES.items() for w in words.split()}
        self.cache: dict[str, tuple[str, float] | None] = {}

    def symbol(self, word: str) -> tuple[str, float] | None:
        weight = next((self.lexicon[e] for e in entries(word) if e in self.lexicon), 0.0)
        if weight >= self.least_weight:
            return "insult", weight
        return (self.roles[word], 3.0 if self.roles[word] == "violence" else 0.0) if word in self.roles else None

    def weight(self, text: str) -> float:
        """The summed weight of the text's clauses."""
        lowered = text.lower()
        words = set(WORD.findall(lowered))
        if len(self.cache) > CACHE_ENTRIES:
            self.cache.clear()
        for word in words:
            if word not in self.cache:
                self.cache[word] = self.symbol(word)
        total = 0.0
        if any(s and s[1] for s in map(self.cache.__getitem__, words)):
            for clause in CLAUSE.split(lowered):
                symbols = [s for w in WORD.findall(clause) if (s := self.cache.get(w))]
                total += clause_weight(symbols, self.grammar)
        return total

    def __call__(self, text: str) -> float:
        return 1 / (1 + math.exp(-min(self.weight(text) - self.midpoint, 35.0)))


def best_midpoint(weights: list[float], labels: list[int], least: float = 2.5) -> float:
    """The weight that separates toxic from clean texts with the fewest errors, midway in its gap."""
    order = sorted(zip(weights, labels))
    errors = sum(1 for _, y in order if not y)  # all called toxic
    best, midpoint, before = math.inf, least, 0.0
    for weight, y in order:
        if weight > before:
            if weight > least and errors < best:
                best, midpoint = errors, max(least, (before + weight) / 2)
            before = weight
        errors += 1 if y else -1
    return midpoint


def fit_rows(rows: list[tuple[str, int]]) -> dict:
    lexicon = learn_lexicon(rows)
    scorer = Scorer(lexicon)
    return {"lexicon": lexicon, "midpoint": best_midpoint([scorer.weight(t) for t, _ in rows], [y for _, y in rows])}


def fit_toxicity(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> dict:
    """Lexicon and midpoint, learned in one task from at most ``limit`` labelled documents.

    Without labelled documents the lexicon is empty, and only threats count.
    """
    def fit(batches):
        rows = [row for b in batches for row in zip(b.column("text").to_pylist(), b.column("label").to_pylist())]
        yield pa.RecordBatch.from_arrays([pa.array([json.dumps(fit_rows(rows))])], names=["model"])

    fitted = training_sample(docs, labels, "toxic", limit).mapInArrow(fit, "model string").collect()
    return json.loads(fitted[0]["model"]) if fitted else {"lexicon": {}}


def score_toxicity(docs: DataFrame, model: dict) -> DataFrame:
    """doc_id and score of every row, from 0 to 1; a null or empty text scores lowest."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    key = ("toxicity", crc32(json.dumps(model, sort_keys=True).encode()))

    def score(batch: pa.RecordBatch):
        scorer = once(key, lambda: Scorer(**shared.value))
        for block in blocks(batch):
            scores = np.array([scorer(t or "") for t in block.column("text").to_pylist()], np.float64)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return map_arrow(docs.select("doc_id", "text"), score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, sf_dir: str, threshold: float = 0.5) -> DataFrame:
    """The toxicity score of every document."""
    docs, labels = read_corpus(spark, sf_dir, "documents"), read_corpus(spark, sf_dir, "labels")
    return score_toxicity(docs, fit_toxicity(docs, labels)).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
