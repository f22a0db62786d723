"""URL rules applied through a cascade of Bloom filters, with DataFrame functions only.

Rules name a host and the start of a path. The keys of a URL are its host and parent domains, each
with the starts of its path, so a rule fits a URL exactly when it is one of the URL's keys. Only keys
that are as long as some rule are built.

Whether a key is listed is answered without a join. Level 0 of the cascade is a Bloom filter of the
listed keys. Level 1 holds the corpus keys that level 0 wrongly accepts, level 2 the listed keys
that level 1 wrongly accepts, and so on until a level accepts nothing wrongly. Over the corpus's own
keys the answer is then exact. Level 0's error rate is set so that its false positives are about as
many as the listed keys, which keeps the whole cascade small: it grows with the list, and only with
the logarithm of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import read_corpus

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"

# (verdict, rule); a rule is a host with the start of a path.
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


class BloomLevel:
    """A Bloom filter as packed bits; ``seed`` makes its hashes independent of other levels."""

    def __init__(self, seed: int, hashes: int, size: int, bits: bytes):
        self.seed, self.hashes, self.size, self.bits = seed, hashes, size, bits

    def accepts(self, key: Column) -> Column:
        found = F.lit(True)
        for position in _positions(key, self.seed, self.hashes, self.size):
            byte = F.lit(self.bits).substr((F.floor(position / 8) + 1).cast("int"), F.lit(1))
            value = F.conv(F.hex(byte), 16, 10).cast("int")
            found = found & (F.expr("1") == F.floor(value / F.pow(F.lit(2), position % 8)) % 2)
        return found


def _positions(key: Column, seed: int, hashes: int, size: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(seed), F.lit(i), key), F.lit(size)) for i in range(hashes)]


def bloom_level(keys: DataFrame, count: int, error_rate: float, seed: int) -> BloomLevel:
    """A Bloom filter of the column ``key``; its bytes are combined on the executors first."""
    hashes = max(1, round(math.log2(1 / error_rate)))
    size = 8 * max(8, math.ceil(count * hashes / math.log(2) / 8))
    places = keys.select(F.explode(F.array(*_positions(F.col("key"), seed, hashes, size))).alias("p"))
    filled = places.groupBy(F.floor(F.col("p") / 8).alias("at")).agg(
        F.bit_or(F.pow(F.lit(2), F.col("p") % 8).cast("int")).alias("byte"))
    bits = bytearray(size // 8)
    for row in filled.toLocalIterator():  # at most one row for each byte of the filter
        bits[row["at"]] = row["byte"]
    return BloomLevel(seed, hashes, size, bytes(bits))


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[BloomLevel]:
    """The levels that separate the keys of ``listed`` from all others in ``universe`` (column ``key``)."""
    listed = listed.distinct()
    n_listed = listed.count()
    if not n_listed:
        return []
    n_universe = universe.agg(F.approx_count_distinct("key")).first()[0]
    levels = [bloom_level(listed, n_listed, min(0.5, n_listed / max(n_universe, 1)), 0)]
    # Few keys get past level 0, so only they are compared with the list itself.
    others = universe.where(levels[0].accepts(F.col("key"))).distinct().join(listed, "key", "left_anti").persist()
    sides = [others, listed]
    while count := sides[0].count():
        levels.append(bloom_level(sides[0], count, 0.5, len(levels)))
        sides = [sides[1].where(levels[-1].accepts(F.col("key"))), sides[0]]
    others.unpersist()
    return levels


def is_listed(levels: list[BloomLevel], key: Column) -> Column:
    """Membership of a key: the first level that rejects it decides."""
    answer = F.lit(len(levels) % 2 == 1)
    for i in reversed(range(len(levels))):
        answer = F.when(~levels[i].accepts(key), F.lit(i % 2 == 1)).otherwise(answer)
    return answer


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path): host lower-cased in A-Z; both empty for a null URL or one without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, URL, i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def url_keys(host: Column, path: Column, host_labels: Sequence[int], path_lengths: Sequence[int]) -> Column:
    """The host's last labels, as many as given, each joined with the path's starts of the given lengths."""
    labels = F.split(host, r"\.")
    known = lambda values: F.filter(F.array(*values), lambda value: value.isNotNull())
    hosts = known([F.when(F.size(labels) >= n, F.array_join(F.slice(labels, -n, n), ".")) for n in host_labels])
    starts = known([F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths])
    return F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda start: F.concat(h, start))))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = URL_RULES, default: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of every row of ``pages``.

    The longest fitting rule decides, and of equally long ones that with the longer host. Where
    none fits, ``rule`` is null and the verdict is ``default``, which holds for null and malformed
    URLs too. A rule listed as both allow and block blocks.
    """
    spark = pages.sparkSession
    lengths = sorted({len(rule) - rule.index("/") for _, rule in rules})
    labels = sorted({rule[:rule.index("/")].count(".") + 1 for _, rule in rules})
    host, path = url_parts(F.col("url"))
    keyed = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "_keys", url_keys(F.col("host"), F.col("path"), labels or [1], lengths or [1]))
    universe = keyed.select(F.explode("_keys").alias("key"))
    cascades = {}
    for verdict in ("allow", "block"):
        keys = [F.lit(rule) for v, rule in rules if v == verdict]
        listed = spark.range(1).select(F.explode(F.array(*keys)).alias("key")) if keys else spark.range(0).select(
            F.lit("").alias("key"))
        cascades[verdict] = build_cascade(listed, universe)

    def longest(verdict: str) -> Column:
        fits = F.filter("_keys", lambda key: is_listed(cascades[verdict], key))
        return F.array_max(F.transform(fits, lambda key: F.struct(
            F.length(key).alias("n"), F.instr(key, "/").alias("host"), F.lit(verdict).alias("verdict"),
            key.alias("rule"))))

    best = keyed.withColumn("_best", F.greatest(longest("allow"), longest("block")))
    return best.select("page_id", "host", "path", F.col("_best.rule").alias("rule"),
                       F.coalesce("_best.verdict", F.lit(default)).alias("verdict"))


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which crawled pages the URL rules let through."""
    return filter_urls(read_corpus(spark, sf_dir, "pages").select("page_id", "url"))
