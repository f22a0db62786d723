"""Isolation forests (Liu, Ting and Zhou, ICDM 2008) fitted and applied as Spark jobs.

* Sampling: each tree gets ``psi = min(256, n)`` distinct rows of its model. The model's rows are
  numbered once in the order of a seeded hash; each tree draws distinct numbers.
* Growing: trees are grown in Python, one ``applyInPandas`` group per block of trees, each group
  holding at most block x psi rows. A random non-constant feature and a uniform split between its
  bounds are drawn until a node has one row, identical rows, or depth ceil(log2 psi).
* Scoring: rows and models meet by the model's key, a large model's rows in several slices. Few rows walk
  down the trees; for many rows each tree becomes a table of path lengths between its thresholds, in which
  all rows are looked up at once. Path length is leaf depth + c(leaf size); the raw score is
  -2^(-mean path / c(psi)); the model offset is the ``contamination`` quantile of the training
  rows' raw scores, so a score below 0 marks the expected share of training rows.
"""

from __future__ import annotations

import io
import math
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.joins import broadcast_if_small
from tidemark.operators.quantiles import exact_quantiles
from tidemark.operators.sequencing import positions
from tidemark.session import cut_lineage

FEATURES = ["temp_z", "sal_z", "oxygen_z"]
MAX_SAMPLE = 256
TREE_BLOCK = 16
# Rows of a model that one task numbers.
NUMBERING_ROWS = 200_000
# Rows that are scored in one task, and at once.
SLICE_ROWS = 100_000
BATCH_ROWS = 32_768
# From this number of rows on, tables of path lengths take less time than walks.
TABLE_ROWS = 2_000
EULER_GAMMA = 0.5772156649

NODE_SCHEMA = T.StructType([
    T.StructField("model_key", T.StringType()), T.StructField("tree_id", T.IntegerType()),
    T.StructField("node_id", T.IntegerType()), T.StructField("depth", T.IntegerType()),
    T.StructField("feature", T.IntegerType()), T.StructField("threshold", T.DoubleType()),
    T.StructField("left", T.IntegerType()), T.StructField("right", T.IntegerType()),
    T.StructField("size", T.LongType())])
META_COLUMNS = ["model_key", "n_trees", "sample_size", "n_train", "contamination", "offset",
                "share_below_zero"]


def avg_path(n) -> float:
    """c(n): average path length of an unsuccessful search in a binary search tree of n rows."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER_GAMMA) - 2.0 * (n - 1) / n


def _avg_path_array(sizes: np.ndarray) -> np.ndarray:
    s = sizes.astype(float)
    out = np.zeros_like(s)
    big = s > 2
    out[s == 2] = 1.0
    out[big] = 2.0 * (np.log(s[big] - 1) + EULER_GAMMA) - 2.0 * (s[big] - 1) / s[big]
    return out


def _unit_hash(*cols) -> "F.Column":
    """Uniform [0, 1) from a seeded 64-bit hash."""
    return F.xxhash64(*cols).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))


def sample_rows(features: DataFrame, trees: DataFrame, seed: int) -> DataFrame:
    """Training rows per (model_key, tree_id): ``psi`` distinct rows of the model, drawn at random.

    ``features``: model_key, row_key, FEATURES. ``trees``: model_key, n_trees (one row per model).
    All rows of a model are numbered in the order of a seeded hash, and each tree draws numbers.
    """
    n = features.groupBy("model_key").agg(F.count(F.lit(1)).alias("n"))
    plan = n.join(trees, "model_key").withColumn("psi", F.least(F.col("n"), F.lit(MAX_SAMPLE)))

    def draw(batches):
        for pdf in batches:
            for m in pdf.itertuples():
                numbers = [_tree_rng(seed, m.model_key, tree).choice(m.n, m.psi, replace=False, shuffle=False)
                           for tree in range(m.n_trees)]
                yield pd.DataFrame({"model_key": m.model_key, "tree_id": np.repeat(np.arange(m.n_trees), m.psi),
                                    "_number": np.concatenate(numbers) + 1})

    tasks = features.sparkSession.sparkContext.defaultParallelism
    draws = plan.repartition(tasks, "model_key").mapInPandas(draw, "model_key string, tree_id int, _number long")
    largest = n.agg(F.max("n")).first()[0] or 0
    hashed = features.withColumn("_u", _unit_hash(F.lit(seed), F.col("model_key"), F.col("row_key")))
    numbered = positions(hashed, ["model_key"], ["_u", "row_key"],
                         F.floor(F.col("_u") * F.lit(largest // NUMBERING_ROWS + 1)), "_number", 1)
    return draws.join(numbered, ["model_key", "_number"]).select("model_key", "tree_id", "row_key", *FEATURES)


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int):
    """Grow one isolation tree on rows ``x``; returns node rows (preorder)."""
    nodes = []

    def build(idx: np.ndarray, depth: int) -> int:
        node_id = len(nodes)
        nodes.append(None)
        sub = x[idx]
        if depth >= max_depth or len(idx) <= 1:
            nodes[node_id] = (depth, -1, 0.0, -1, -1, len(idx))
            return node_id
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            nodes[node_id] = (depth, -1, 0.0, -1, -1, len(idx))
            return node_id
        feat = int(usable[rng.integers(usable.size)])
        thr = float(lo[feat] + (hi[feat] - lo[feat]) * rng.random())
        if thr >= hi[feat]:
            thr = float(lo[feat])
        go_left = sub[:, feat] <= thr
        left = build(idx[go_left], depth + 1)
        right = build(idx[~go_left], depth + 1)
        nodes[node_id] = (depth, feat, thr, left, right, len(idx))
        return node_id

    build(np.arange(len(x)), 0)
    return nodes


def _tree_rng(seed: int, model_key: str, tree_id: int) -> np.random.Generator:
    return np.random.default_rng([seed, zlib.crc32(model_key.encode("utf-8")), tree_id])


def fit_nodes(samples: DataFrame, seed: int) -> DataFrame:
    """Grow every sampled tree; groups are (model_key, block of trees) of bounded size."""
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (model_key, tree_id), g in pdf.groupby(["model_key", "tree_id"], sort=True):
            g = g.sort_values("row_key")
            x = g[FEATURES].to_numpy(dtype=float)
            psi = len(x)
            max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
            rng = _tree_rng(seed, model_key, int(tree_id))
            for node_id, (depth, feat, thr, left, right, size) in enumerate(grow_tree(x, rng, max_depth)):
                out.append((model_key, int(tree_id), node_id, depth, feat, thr, left, right, size))
        return pd.DataFrame(out, columns=NODE_SCHEMA.fieldNames())

    blocked = samples.withColumn("_block", (F.col("tree_id") / TREE_BLOCK).cast("int"))
    return blocked.groupBy("model_key", "_block").applyInPandas(
        lambda pdf: grow(pdf.drop(columns=["_block"])), NODE_SCHEMA)


class Forest:
    """One model's nodes as dense arrays (trees x nodes) for vectorised traversal."""

    FIELDS = ["feat", "thr", "left", "right", "leaf", "depth", "psi"]

    def __init__(self, **arrays: np.ndarray):
        self.arrays = arrays

    @classmethod
    def of_nodes(cls, g: pd.DataFrame, sample_size: int) -> Forest:
        shape = int(g["tree_id"].max()) + 1, int(g["node_id"].max()) + 1
        feat, (left, right) = np.full(shape, -1, np.int8), np.zeros((2, *shape), np.int16)
        thr, leaf = np.zeros((2, *shape))
        t, i = g["tree_id"].to_numpy(), g["node_id"].to_numpy()
        feat[t, i] = g["feature"].to_numpy()
        thr[t, i] = g["threshold"].to_numpy()
        left[t, i] = np.maximum(g["left"].to_numpy(), 0)
        right[t, i] = np.maximum(g["right"].to_numpy(), 0)
        leaf[t, i] = g["depth"].to_numpy() + _avg_path_array(g["size"].to_numpy())
        return cls(feat=feat, thr=thr, left=left, right=right, leaf=leaf, depth=np.array(g["depth"].max()),
                   psi=np.array(sample_size))

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **self.arrays)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Forest:
        with np.load(io.BytesIO(data)) as arrays:
            return cls(**{name: arrays[name] for name in cls.FIELDS})

    def raw_scores(self, x: np.ndarray) -> np.ndarray:
        psi = int(self.arrays["psi"])
        if psi <= 1:
            return np.full(len(x), -0.5)
        paths = self._looked_up_paths(x) if len(x) >= TABLE_ROWS else self._walked_paths(x)
        return -np.power(2.0, -paths / self.arrays["feat"].shape[0] / avg_path(psi))

    def _walked_paths(self, x: np.ndarray) -> np.ndarray:
        """Each row's path lengths in all trees, added up: all trees are walked level by level."""
        feat, thr, left, right, leaf, depth, _ = (self.arrays[name] for name in self.FIELDS)
        rows, tree = np.arange(len(x))[None, :], np.arange(feat.shape[0])[:, None]
        node = np.zeros((feat.shape[0], len(x)), dtype=np.int64)
        for _ in range(int(depth)):
            f = feat[tree, node]
            nxt = np.where(x[rows, np.maximum(f, 0)] <= thr[tree, node], left[tree, node], right[tree, node])
            node = np.where(f >= 0, nxt, node)
        return leaf[tree, node].sum(axis=0)

    def _boxes(self):
        """Per tree the leaves that can be reached, as boxes: lower bounds (exclusive), upper bounds, path lengths."""
        feat, thr, left, right, leaf, depth, _ = (self.arrays[name] for name in self.FIELDS)
        low = np.full((*feat.shape, len(FEATURES)), -np.inf)
        high = np.full_like(low, np.inf)
        tree, node = np.arange(feat.shape[0]), np.zeros(feat.shape[0], np.int64)
        leaves = np.zeros(feat.shape, bool)
        for _ in range(int(depth) + 1):
            f = feat[tree, node]
            leaves[tree[f < 0], node[f < 0]] = True
            tree, node, f = tree[f >= 0], node[f >= 0], f[f >= 0]
            t, lower, upper = thr[tree, node], left[tree, node], right[tree, node]
            for child in (lower, upper):
                low[tree, child], high[tree, child] = low[tree, node], high[tree, node]
            high[tree, lower, f] = np.minimum(high[tree, lower, f], t)
            low[tree, upper, f] = np.maximum(low[tree, upper, f], t)
            tree, node = np.tile(tree, 2), np.concatenate([lower, upper])
        for t, held in enumerate(leaves):
            yield low[t, held], high[t, held], leaf[t, held]

    def _looked_up_paths(self, x: np.ndarray) -> np.ndarray:
        """The same sums by tables: a tree's thresholds cut the space into cells of equal path length.

        Rows are sorted by each feature once, so a tree's thresholds find the cells of all rows by few searches.
        """
        order = np.argsort(x[:, 0], kind="stable")  # neighbours then read neighbouring cells
        batches = []
        for start in range(0, len(x), BATCH_ROWS):
            rows = x[order[start:start + BATCH_ROWS]]
            ranks = np.argsort(rows[:, 1:], axis=0, kind="stable")
            ordered = [rows[:, 0].copy(), *np.take_along_axis(rows[:, 1:], ranks, 0).T.copy()]
            batches.append((start, ordered, [None, *np.argsort(ranks, axis=0).T.copy()]))  # the first is in place
        total = np.zeros(len(x))
        for low, high, paths in self._boxes():
            cuts = [np.unique(bounds[bounds < np.inf]) for bounds in high.T]
            sizes = [len(c) + 1 for c in cuts]
            firsts = np.column_stack([c.searchsorted(b, "right") for c, b in zip(cuts, low.T)]).tolist()
            ends = np.column_stack([c.searchsorted(b) + 1 for c, b in zip(cuts, high.T)]).tolist()
            table = np.zeros(sizes)
            for first, end, path in zip(firsts, ends, paths.tolist()):
                table[tuple(map(slice, first, end))] = path
            steps = [np.arange(n) * (stride // table.itemsize) for n, stride in zip(sizes, table.strides)]
            for start, ordered, places in batches:
                cell = np.zeros(len(ordered[0]), np.int64)
                for values, place, cut, step in zip(ordered, places, cuts, steps):
                    edges = np.concatenate([[0], values.searchsorted(cut, "right"), [len(values)]])
                    cells = np.repeat(step, edges[1:] - edges[:-1])
                    cell += cells if place is None else cells.take(place)
                total[start:start + len(cell)] += table.ravel().take(cell)
        sums = np.empty(len(x))
        sums[order] = total
        return sums


def pack_models(nodes: DataFrame, meta: DataFrame) -> DataFrame:
    """(model_key, forest): each model's node arrays in one row. A model has trees x 511 nodes at most."""
    def pack(g: pd.DataFrame) -> pd.DataFrame:
        forest = Forest.of_nodes(g, int(g["sample_size"].iloc[0]))
        return pd.DataFrame({"model_key": g["model_key"].iloc[:1], "forest": [forest.to_bytes()]})

    sized = nodes.join(broadcast_if_small(meta.select("model_key", "sample_size")), "model_key")
    return sized.groupBy("model_key").applyInPandas(pack, "model_key string, forest binary")


def raw_scores(models: DataFrame, rows: DataFrame) -> DataFrame:
    """Adds ``raw_score`` under the model in ``model_key``; NULL where there is no such model.

    Rows and models (see ``pack_models``) meet by key, however many models there are, and neither passes
    the driver. A model's rows are split into slices of about SLICE_ROWS, each of which gets the model.
    """
    sizes = cut_lineage(rows.groupBy("model_key").agg(F.count(F.lit(1)).alias("_rows")))
    slices = broadcast_if_small(sizes.select("model_key", F.ceil(F.col("_rows") / SLICE_ROWS).cast("int").alias("_slices")))
    columns = rows.columns
    number = F.pmod(F.xxhash64(*columns), F.coalesce("_slices", F.lit(1)))  # the same if a task is repeated
    dealt = rows.join(slices, "model_key", "left").withColumn("_slice", number.cast("int")).drop("_slices")
    copies = models.join(slices, "model_key").select(
        "model_key", "forest", F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)).alias("_slice"))

    def score(table: pa.Table, model: pa.Table) -> pa.Table:
        scores = pa.nulls(table.num_rows, pa.float64())
        if table.num_rows and model.num_rows:
            forest = Forest.from_bytes(model.column("forest")[0].as_py())
            x = np.column_stack([table.column(f).to_numpy() for f in FEATURES]).astype(float)
            scores = pa.array(forest.raw_scores(x))
        return table.select(columns).append_column("raw_score", scores)

    schema = T.StructType(rows.schema.fields + [T.StructField("raw_score", T.DoubleType())])
    keys = ["model_key", "_slice"]
    # Slices are small but take long, so they aren't left to be joined into few tasks by their size.
    spark = rows.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism,
                (sizes.agg(F.sum("_rows")).first()[0] or 0) // SLICE_ROWS)
    return dealt.repartition(tasks, *keys).groupBy(*keys).cogroup(
        copies.repartition(tasks, *keys).groupBy(*keys)).applyInArrow(score, schema)


def fit_forests(features: DataFrame, n_trees: int, contamination: float, seed: int = 42):
    """Fit one forest per ``model_key`` of ``features`` (model_key, row_key, FEATURES) in one job.

    Returns (nodes, metadata) DataFrames, both stored below the shared folder.
    """
    # The training table feeds sampling, counts and offset scoring: compute it once.
    features = cut_lineage(features.select("model_key", "row_key", *FEATURES))
    trees = features.select("model_key").distinct().withColumn("n_trees", F.lit(int(n_trees)))
    samples = sample_rows(features, trees, seed)
    nodes = cut_lineage(fit_nodes(samples, seed))
    n = features.groupBy("model_key").agg(F.count(F.lit(1)).alias("n_train"))
    base = (n.join(trees, "model_key").withColumn("sample_size", F.least(F.col("n_train"), F.lit(MAX_SAMPLE)))
            .withColumn("contamination", F.lit(float(contamination))))
    base = cut_lineage(base)
    scored = cut_lineage(raw_scores(pack_models(nodes, base), features).select("model_key", "raw_score"))
    off = cut_lineage(exact_quantiles(scored, "model_key", "raw_score", contamination, "offset"))
    share = scored.join(broadcast_if_small(off), "model_key").groupBy("model_key").agg(
        F.avg(F.when(F.col("raw_score") - F.col("offset") < 0, 1.0).otherwise(0.0)).alias("share_below_zero"))
    meta = (base.join(off, "model_key").join(share, "model_key")
            .select("model_key", F.col("n_trees").cast("int"), F.col("sample_size").cast("int"),
                    F.col("n_train").cast("long"), F.col("contamination").cast("double"), "offset",
                    "share_below_zero"))
    return nodes, meta


def score_rows(spark: SparkSession, nodes: DataFrame, meta: DataFrame, rows: DataFrame,
               zone_col: str = "zone_key", fallback: str = "global") -> DataFrame:
    """Adds ``model_key`` (the row's zone model if stored, else ``fallback``) and
    ``anomaly_score`` = raw score - offset; lower is more anomalous."""
    keys = meta.select(F.col("model_key").alias("_mk"), "offset")
    r = rows.join(broadcast_if_small(keys), F.col(zone_col) == F.col("_mk"), "left")
    r = r.withColumn("model_key", F.coalesce(F.col("_mk"), F.lit(fallback))).drop("_mk", "offset")
    r = r.join(broadcast_if_small(meta.select("model_key", "offset")), "model_key", "left")
    scored = raw_scores(pack_models(nodes, meta), r)
    return scored.withColumn("anomaly_score", F.col("raw_score") - F.col("offset")).drop("raw_score", "offset")
