"""Isolation forest: exact scoring of stored nodes, determinism and outlier behaviour."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.operators import forest as fr
from tidemark.operators.features import normal_core_by_zone
from tidemark.operators.quantiles import exact_quantiles


def test_avg_path_values():
    assert fr.avg_path(1) == 0.0 and fr.avg_path(2) == 1.0
    assert math.isclose(fr.avg_path(256), 2 * (math.log(255) + 0.5772156649) - 2 * 255 / 256)


def test_hand_written_forest(spark):
    # Two stumps on temp_z; leaves of sizes 1 and 3 at depth 1, sample size 4.
    rows = [("m", t, 0, 0, 0, 0.5, 1, 2, 4) for t in range(2)]
    rows += [("m", t, 1, 1, -1, 0.0, -1, -1, 1) for t in range(2)]
    rows += [("m", t, 2, 1, -1, 0.0, -1, -1, 3) for t in range(2)]
    nodes = spark.createDataFrame(rows, fr.NODE_SCHEMA)
    meta = spark.createDataFrame([("m", 2, 4, 4, 0.25, 0.1, 0.25)],
                                 "model_key string, n_trees int, sample_size int, n_train long, "
                                 "contamination double, offset double, share_below_zero double")
    feats = spark.createDataFrame([("m", 1, 0.2, 0.0, 0.0), ("m", 2, 0.9, 0.0, 0.0), ("x", 3, 0.5, 0.0, 0.0)],
                                  "zone_key string, btl_cnt long, temp_z double, sal_z double, oxygen_z double")
    got = {r.btl_cnt: (r.model_key, r.anomaly_score)
           for r in fr.score_rows(spark, nodes, meta, feats, fallback="m").collect()}
    c4 = 2 * (math.log(3) + 0.5772156649) - 2 * 3 / 4
    c3 = 2 * (math.log(2) + 0.5772156649) - 2 * 2 / 3
    left = -2 ** (-(1 + 0.0) / c4) - 0.1
    right = -2 ** (-(1 + c3) / c4) - 0.1
    assert got[1][0] == "m" and math.isclose(got[1][1], left)
    assert math.isclose(got[2][1], right)
    assert math.isclose(got[3][1], left)  # 0.5 <= threshold goes left


def _walk(nodes, x):
    by = {(r.tree_id, r.node_id): r for r in nodes}
    trees = sorted({t for t, _ in by})
    total = 0.0
    for t in trees:
        n = by[(t, 0)]
        while n.feature >= 0:
            n = by[(t, n.left if x[n.feature] <= n.threshold else n.right)]
        total += n.depth + fr.avg_path(n.size)
    return total / len(trees)


@pytest.fixture(scope="module")
def synthetic(spark):
    rng = np.random.default_rng(7)
    core = rng.normal(0, 0.3, size=(1500, 3))
    rows = [("global", i, *map(float, core[i])) for i in range(len(core))]
    return spark.createDataFrame(rows, "model_key string, row_key long, temp_z double, sal_z double, oxygen_z double")


def test_fit_is_exact_deterministic_and_isolates_outliers(spark, synthetic):
    nodes, meta = fr.fit_forests(synthetic, 60, 0.25, seed=42)
    m = meta.first()
    assert m.n_trees == 60 and m.sample_size == 256 and m.n_train == 1500
    assert abs(m.share_below_zero - 0.25) <= 0.01
    # Repartitioning the input does not change the model.
    nodes2, meta2 = fr.fit_forests(synthetic.repartition(7, "row_key"), 60, 0.25, seed=42)
    assert nodes.exceptAll(nodes2).isEmpty() and nodes2.exceptAll(nodes).isEmpty()
    assert meta2.first().offset == m.offset
    # Stored nodes give exact scores: compare with a plain tree walk.
    node_rows = nodes.collect()
    pts = [(0.1, -0.2, 0.05), (5.0, 5.0, -5.0), (-6.0, 0.0, 7.0)]
    feats = spark.createDataFrame([("global", i, *p) for i, p in enumerate(pts)],
                                  "zone_key string, btl_cnt long, temp_z double, sal_z double, oxygen_z double")
    got = {r.btl_cnt: r.anomaly_score for r in fr.score_rows(spark, nodes, meta, feats).collect()}
    for i, p in enumerate(pts):
        want = -2 ** (-_walk(node_rows, p) / fr.avg_path(256)) - m.offset
        assert math.isclose(got[i], want, rel_tol=1e-12)


def test_planted_outliers_score_lowest(spark, synthetic):
    # Planted rows with every |z| >= 5 among the fitted rows score below every core row.
    planted = spark.createDataFrame([("global", 10_000 + i, *p) for i, p in enumerate(
        [(5.0, 5.0, -5.0), (-6.0, 5.5, 7.0), (8.0, -5.0, 5.0)])], synthetic.schema)
    fitted = synthetic.unionByName(planted)
    nodes, meta = fr.fit_forests(fitted, 100, 0.25, seed=42)
    rows = fitted.withColumnRenamed("model_key", "zone_key").withColumnRenamed("row_key", "btl_cnt")
    s = fr.score_rows(spark, nodes, meta, rows)
    top = s.where(F.col("btl_cnt") >= 10_000).agg(F.max("anomaly_score")).first()[0]
    core = s.where(F.col("btl_cnt") < 10_000).agg(F.min("anomaly_score")).first()[0]
    assert top < core


def test_small_model_uses_every_row(spark):
    rows = [("z", i, float(i % 5), 0.0, float(i % 3)) for i in range(40)]
    f = spark.createDataFrame(rows, "model_key string, row_key long, temp_z double, sal_z double, oxygen_z double")
    samples = fr.sample_rows(f, f.select("model_key").distinct().withColumn("n_trees", F.lit(5)), 42)
    per_tree = samples.groupBy("tree_id").agg(F.count_distinct("row_key").alias("n")).collect()
    assert len(per_tree) == 5 and all(r.n == 40 for r in per_tree)


def test_a_large_models_rows_are_split(spark, synthetic, monkeypatch):
    nodes, meta = fr.fit_forests(synthetic, 20, 0.25, seed=42)
    rows = synthetic.withColumnRenamed("model_key", "zone_key").withColumnRenamed("row_key", "btl_cnt")
    whole = fr.score_rows(spark, nodes, meta, rows).collect()
    monkeypatch.setattr(fr, "SLICE_ROWS", 100)
    split = fr.score_rows(spark, nodes, meta, rows)
    assert sorted(split.collect()) == sorted(whole) and len(whole) == 1500


def test_tables_of_path_lengths_equal_walks():
    rng = np.random.default_rng(5)
    nodes = []
    for tree in range(12):
        x = rng.normal(0, 1, size=(fr.MAX_SAMPLE if tree else 2, 3)).round(1)
        nodes += [(tree, i, *node) for i, node in enumerate(fr.grow_tree(x, rng, 8))]
    table = pd.DataFrame(nodes, columns=fr.NODE_SCHEMA.fieldNames()[1:])
    forest = fr.Forest.from_bytes(fr.Forest.of_nodes(table, 256).to_bytes())
    rows = rng.normal(0, 2, size=(fr.BATCH_ROWS + 10, 3))
    rows[:500, 1] = table["threshold"][:500]  # a row on a threshold goes left
    rows[500:503] = [[np.nan] * 3, [np.inf, 0, -np.inf], [0, np.nan, 0]]
    assert (forest._looked_up_paths(rows)[:2000] == forest._walked_paths(rows[:2000])).all()
    assert (forest.raw_scores(rows)[-50:] == forest.raw_scores(rows[-50:])).all()


def test_rows_of_one_model_do_not_meet_in_one_task(spark, synthetic):
    models = spark.createDataFrame([("global", b"")], "model_key string, forest binary")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # joins that are left to the planner shuffle rows by their key
    try:
        quantile = exact_quantiles(synthetic, "model_key", "temp_z", 0.25, "q")
        for df in (quantile, fr.raw_scores(models, synthetic)):
            assert "SortMergeJoin" not in df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)


def test_many_small_models_are_fitted_and_scored_at_once(spark):
    n = 300
    rows = spark.range(20 * n).select(
        F.concat(F.lit("zone "), (F.col("id") % n).cast("string")).alias("model_key"), F.col("id").alias("row_key"),
        *[(F.pmod(F.xxhash64("id", F.lit(c)), F.lit(1000)) / 1000).alias(c) for c in fr.FEATURES])
    nodes, meta = fr.fit_forests(rows, 3, 0.25, seed=1)
    assert meta.count() == n and {r.n_train for r in meta.collect()} == {20}
    unknown = spark.createDataFrame([("nowhere", -1, 0.0, 0.0, 0.0)], rows.schema)
    scored = fr.raw_scores(fr.pack_models(nodes, meta), rows.unionByName(unknown)).collect()
    assert len(scored) == 20 * n + 1 and [r.row_key for r in scored if r.raw_score is None] == [-1]


def test_quantiles_equal_percentiles(spark):
    rng = np.random.default_rng(3)
    values = {"normal": rng.normal(size=5000), "ties": rng.integers(0, 3, 999) / 7, "one": [2.5], "two": [1.0, 4.0],
              "equal": [3.0] * 50, "wide": [*rng.normal(size=200) * 1e-9, 1e12, -1e12]}
    df = spark.createDataFrame([(k, float(x)) for k, xs in values.items() for x in xs] + [("one", None), ("none", None)],
                               "k string, x double")
    for share in (0.0, 0.2, 0.25, 0.5, 1.0):
        got = {r.k: r.q for r in exact_quantiles(df, "k", "x", share, "q").collect()}
        want = {r.k: r.q for r in df.where("x is not null").groupBy("k").agg(F.percentile("x", F.lit(share)).alias("q")).collect()}
        assert got == want


def test_zone_features_are_stored_before_their_core_is_taken(spark):
    rows = [("a", 1, 1, 0.1, 0.2, 0.3), ("a", 2, 1, 2.0, 0.0, 0.0), ("b", 3, 1, 5.0, 0.0, 0.0), (None, 4, 1, 0.0, 0.0, 0.0)]
    core = normal_core_by_zone(spark.createDataFrame(
        rows, "zone_key string, btl_cnt long, month int, temp_z double, sal_z double, oxygen_z double"))
    assert sorted(r.btl_cnt for r in core.collect()) == [1, 3]  # zone b has no core and keeps its row
    assert core.inputFiles()
