"""Plan shape of the flagship scoring job, and document round trips."""

import contextlib
import io
import re
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import readings as rd
from tidemark.plans import offline, series
from tidemark.sources import documents
from tidemark.sources.tables import read_table


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_zone_scoring_plan_is_jvm_only_and_shuffles_readings_once(spark, small_dir):
    zb, gb = offline.zone_baselines(spark, small_dir), offline.global_baselines(spark, small_dir)
    readings = spark.read.parquet(f"{small_dir}/sensor_readings.parquet")
    plan = _plan(rd.score_by_zone(rd.first_arrivals(readings), zb, gb))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    tree = plan.split("\n\n")[0]
    shuffles = re.findall(r"(?<!Broadcast)Exchange \(", tree)
    assert len(shuffles) == 1  # the one shuffle of readings: by reading_id, to drop redeliveries
    assert "BroadcastHashJoin" in tree and "SortMergeJoin" not in tree and "NestedLoop" not in tree


def test_zone_series_document_round_trip(spark, small_dir):
    path = tempfile.mkdtemp(prefix="tidemark-doc-") + "/zone-series"
    rows = series.build_zone_series(spark, small_dir, out_path=path)
    schema = T.StructType([T.StructField("zone_key", T.StringType()), T.StructField("zone", T.StringType()),
                           T.StructField("ts", T.StringType())] +
                          [T.StructField(c, T.DoubleType()) for c in series.sr.VALUE_COLUMNS])
    back = documents.read_keyed_document(spark, path, schema, key="doc_key")
    back = back.select("zone_key", "zone", F.to_timestamp("ts", "yyyy-MM-dd'T'HH:mm:ss").cast("timestamp_ntz").alias("ts"),
                       *series.sr.VALUE_COLUMNS)
    assert back.exceptAll(rows).isEmpty() and rows.exceptAll(back).isEmpty()


def test_global_baseline_document_round_trip(spark, small_dir):
    from tidemark.operators.baselines_io import parse_document
    path = tempfile.mkdtemp(prefix="tidemark-doc-") + "/global"
    rows = offline.build_global_baselines(spark, small_dir, out_path=path)
    text = "".join(r.value for r in spark.read.text(path, wholetext=True).collect())
    parsed = parse_document(text, "global-array")
    assert parsed["error"] is None and [e["month"] for e in parsed["entries"]] == list(range(1, 13))
    got = {e["month"]: e["temp_mean"] for e in parsed["entries"]}
    assert got == {r.month: r.temp_mean for r in rows.collect()}


def test_raw_table_reader_prunes_columns(spark, small_dir):
    plan = _plan(read_table(spark, small_dir, "bottle_samples").select("btl_cnt", "t_degc").where("t_degc > 10"))
    assert "ReadSchema: struct<btl_cnt:bigint,t_degc:double>" in plan
    assert "PushedFilters: [IsNotNull(t_degc), GreaterThan(t_degc,10.0)]" in plan
