"""Live buoy readings as a stream: scoring, logs, latest state, worst zone per tick, alert state.

``score_stream`` is the entry of the live pipeline: it drops redelivered readings, rejects rows
that cannot be scored, scores the rest against static (broadcast) baselines and appends the
readings log, the alerts log, the payload archive and a scored table that the other live queries
read as their own streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.scoring import zone_display_name
from tidemark.functions.text import alert_narrative, threat_of, urgency_of
from tidemark.operators import readings as rd
from tidemark.operators.joins import broadcast_if_small
from tidemark.operators.sequencing import even_buckets, positions
from tidemark.sources import logs
from tidemark.sources.tables import SCHEMAS

SCORED_TABLE = "scored"
READINGS_LOG = "readings_log"
ALERTS_LOG = "alerts_log"
REJECTS = "rejects"
PAYLOADS = "alert_payloads"
LATE = "late_counts"
LATE_AFTER_MINUTES = 10
TICK_MINUTES = 10

LOG_COLUMNS = ["seq", "reading_id", "zone_key", "ts", *rd.MEASURE_COLUMNS, "temp_z", "sal_z", "oxygen_z",
               "anomaly_score", "anomaly_label", "is_anomaly"]
ALERT_LOG_COLUMNS = ["reading_id", "zone_key", "ts", "station_lat", "station_lon", "urgency", "threat",
                     "narrative", "raw_payload"]


def reading_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    r = spark.readStream.schema(SCHEMAS["sensor_readings"])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source)


def reject_reason(df: DataFrame):
    measures = [F.col(c) for c in ["temp_c", "salinity", "dissolved_oxygen"]]
    missing = None
    for m in measures:
        missing = m.isNull() if missing is None else missing | m.isNull()
    return (F.when(F.col("ts").isNull(), F.lit("missing time"))
            .when(missing, F.lit("missing or NaN measure")))


def alert_log_rows(alerts: DataFrame) -> DataFrame:
    """Alert records with a seven-field JSON payload; NULL values are written as null."""
    payload = F.to_json(F.struct(
        F.col("zone_key").alias("zone"),
        F.date_format(F.col("ts"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"),
        F.col("station_lat"), F.col("station_lon"), F.col("urgency"), F.col("threat"),
        F.col("narrative")), {"ignoreNullFields": "false"})
    return alerts.select("reading_id", "zone_key", "ts", "station_lat", "station_lon", "urgency", "threat",
                         "narrative", payload.alias("raw_payload"))


class ScoreBatch:
    """The per-micro-batch work of the scoring stream (also callable on a static DataFrame)."""

    def __init__(self, out_dir: str, zone_rows: DataFrame, global_rows: DataFrame, mode: str = "zone",
                 scorer=None, late_after_minutes: int = LATE_AFTER_MINUTES):
        if mode not in ("zone", "global"):
            raise ValueError("mode must be 'zone' or 'global'")
        self.out_dir = out_dir
        self.zone_rows = zone_rows
        self.global_rows = global_rows
        self.mode = mode
        self.scorer = scorer
        self.late_after_minutes = late_after_minutes

    def _write(self, df: DataFrame, name: str, epoch: int, fmt: str = "parquet") -> None:
        logs.write_epoch(df, f"{self.out_dir}/{name}", epoch, fmt)

    def _store(self, df: DataFrame, name: str, epoch: int) -> DataFrame:
        """Writes ``df`` and returns it as stored, so that what follows from it reads the columns it needs."""
        self._write(df, name, epoch)
        return df.sparkSession.read.schema(df.schema).parquet(f"{self.out_dir}/{name}/epoch={epoch}")

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        """Scores readings that arrive for the first time, each once, and commits all tables together."""
        spark = batch.sparkSession
        if logs.read_manifest(spark, self.out_dir, epoch) is not None:
            return  # stored before a failure
        base = ((logs.read_manifest(spark, self.out_dir, epoch - 1) or {}).get("state") or {}).get("seq", 0)
        b = batch.withColumn("reason", reject_reason(batch)).persist()
        try:
            rejected = b.where(F.col("reason").isNotNull())
            self._write(rejected, REJECTS, epoch)
            late = F.col("arrived_at") > F.col("ts") + F.expr(f"INTERVAL {self.late_after_minutes} MINUTES")
            self._write(b.where(late).groupBy("zone_key").agg(F.count(F.lit(1)).alias("n")), LATE, epoch)
            good = b.where(F.col("reason").isNull()).drop("reason")
            if self.mode == "zone":
                scored = rd.score_by_zone(good, self.zone_rows, self.global_rows, self.scorer)
            else:
                scored = rd.score_global(good, self.global_rows)
                scored = scored if self.scorer is None else self.scorer(scored)
            # Rejected readings have arrived, so streams that read this table must see how new they are.
            mark = rejected.agg(F.max("ts").alias("ts")).where(F.col("ts").isNotNull())
            scored = self._store(scored.unionByName(mark, allowMissingColumns=True), SCORED_TABLE, epoch)
        finally:
            b.unpersist()
        logged = scored.where(F.col("anomaly_score").isNotNull())  # the mark has no score either
        numbered = positions(logged, [], ["arrived_at", "reading_id"], even_buckets(logged, "arrived_at"), "seq", base + 1)
        self._write(numbered.select(*LOG_COLUMNS), READINGS_LOG, epoch)
        alerts = self._store(alert_log_rows(rd.alert_records(scored)), ALERTS_LOG, epoch)
        archive = alerts.select(F.to_json(F.struct(F.col("reading_id").alias("alert_id"),
                                                   F.col("raw_payload").alias("payload"))).alias("value"))
        self._write(archive, PAYLOADS, epoch, fmt="text")
        tables = {name: {} for name in (SCORED_TABLE, REJECTS, LATE, READINGS_LOG, ALERTS_LOG)}
        logs.commit(spark, self.out_dir, epoch, tables | {PAYLOADS: {"fmt": "text"}}, {"seq": base + logged.count()})


def keep_state_on_disk(spark: SparkSession) -> None:
    """State of new streams goes to local disk and the checkpoint folder instead of executor memory.

    Batches store their changes only, and write keys without looking them up again to count them.
    """
    store = "spark.sql.streaming.stateStore"
    spark.conf.set(f"{store}.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    spark.conf.set(f"{store}.rocksdb.changelogCheckpointing.enabled", "true")
    spark.conf.set(f"{store}.rocksdb.trackTotalNumberOfRows", "false")


def score_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str, zone_rows: DataFrame,
                 global_rows: DataFrame, mode: str = "zone", scorer=None, max_files_per_trigger=None,
                 available_now: bool = True, late_after_minutes: int = LATE_AFTER_MINUTES):
    """Start the scoring stream; returns the StreamingQuery."""
    keep_state_on_disk(spark)
    work = ScoreBatch(out_dir, zone_rows, global_rows, mode, scorer, late_after_minutes)
    w = (rd.new_arrivals(reading_stream(spark, source, max_files_per_trigger)).writeStream.outputMode("update")
         .foreachBatch(work).option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="2 seconds")
    return w.start()


def scored_readings(spark: SparkSession, out_dir: str) -> DataFrame:
    """All readings that the scoring stream has scored, without its time marks."""
    return logs.read_log(spark, f"{out_dir}/{SCORED_TABLE}").where(F.col("reading_id").isNotNull())


def turned_away_or_late(spark: SparkSession, out_dir: str) -> DataFrame:
    """What the stream rejected, row by row with the measures missing, and how many readings came late by zone."""
    measures = ["temp_c", "salinity", "dissolved_oxygen"]
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in measures]))
    rejects = logs.read_log(spark, f"{out_dir}/{REJECTS}").select(
        F.lit("reject").alias("kind"), "zone_key", "reading_id", "ts", missing.alias("missing"),
        F.lit(1).cast("long").alias("n"))
    late = logs.read_log(spark, f"{out_dir}/{LATE}").groupBy("zone_key").agg(F.sum("n").alias("n"))
    return rejects.unionByName(late.withColumn("kind", F.lit("late")), allowMissingColumns=True)


def scored_schema(mode: str = "zone", extra=()) -> T.StructType:
    fields = [T.StructField("reading_id", T.LongType()), T.StructField("zone_key", T.StringType()),
              T.StructField("zone", T.StringType()), T.StructField("ts", T.TimestampType())]
    fields += [T.StructField(c, T.DoubleType()) for c in rd.MEASURE_COLUMNS]
    fields += [T.StructField(c, T.DoubleType()) for c in ["temp_z", "sal_z", "oxygen_z", "anomaly_score"]]
    fields += [T.StructField("anomaly_label", T.StringType()), T.StructField("is_anomaly", T.BooleanType())]
    if mode == "zone":
        fields.append(T.StructField("baseline_source", T.StringType()))
    fields.append(T.StructField("arrived_at", T.TimestampType()))
    fields += list(extra)
    fields.append(T.StructField("epoch", T.LongType()))
    return T.StructType(fields)


def scored_stream(spark: SparkSession, scored_dir: str, mode: str = "zone", max_files_per_trigger=None):
    r = spark.readStream.schema(scored_schema(mode))
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(scored_dir)


LATEST_COLUMNS = ["reading_id", "ts", *rd.MEASURE_COLUMNS, "anomaly_score", "anomaly_label", "is_anomaly",
                  "arrived_at"]


def latest_state_stream(spark: SparkSession, scored_dir: str, out_dir: str, checkpoint: str,
                        source_name: str, max_files_per_trigger=None):
    """Latest scored state per zone (NULL zone = the global series), kept across restarts."""
    s = scored_stream(spark, scored_dir, max_files_per_trigger=max_files_per_trigger)
    s = s.where(F.col("anomaly_score").isNotNull())
    agg = s.groupBy("zone_key").agg(
        F.max_by(F.struct(*LATEST_COLUMNS), F.struct("arrived_at", "reading_id")).alias("s"))
    out = agg.select("zone_key", "s.*").drop("arrived_at").withColumn("source", F.lit(source_name))

    def sink(batch, epoch):
        logs.write_epoch(batch, out_dir, epoch)

    return (out.writeStream.outputMode("update").foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def tick_alert_rows(ticks: DataFrame) -> DataFrame:
    """Zone-mode alert state per tick from the tick's worst state."""
    w = F.col("w")
    narrative = alert_narrative(w["zone_key"], zone_display_name(w["zone_key"]))
    active = w["is_anomaly"]
    return ticks.select(
        "tick", active.alias("active"), w["ts"].alias("ts"),
        F.struct(w["station_lat"].alias("lat"), w["station_lon"].alias("lon")).alias("location"),
        F.when(active, narrative).otherwise(F.lit("")).alias("narrative"),
        F.when(active, urgency_of(narrative)).otherwise(F.lit("LOW")).alias("urgency"),
        F.when(active, threat_of(narrative)).otherwise(F.lit("")).alias("threat"),
        zone_display_name(w["zone_key"]).alias("zone"), w["zone_key"].alias("zone_key"))


WORST = ["anomaly_score", "zone_key", "reading_id", "anomaly_label", "is_anomaly", "ts", "station_lat", "station_lon"]


def tick_states(scored: DataFrame) -> DataFrame:
    """Per 10-minute tick: its worst zone state ``w``, its zones and how many readings it counted.

    Readings without zone or score count for neither; they aren't filtered out before, since the
    watermark follows every reading.
    """
    counts = F.col("zone_key").isNotNull() & F.col("anomaly_score").isNotNull()
    return scored.groupBy(F.window("ts", f"{TICK_MINUTES} minutes").alias("_window")).agg(
        F.min(F.when(counts, F.struct(*WORST))).alias("w"),
        F.size(F.collect_set(F.when(counts, F.col("zone_key")))).cast("long").alias("zones_in_tick"),
        F.count(F.when(counts, F.lit(1))).alias("n")).select(
        F.col("_window.start").alias("tick"), "w", "zones_in_tick", "n")


def worst_zone_stream(spark: SparkSession, scored_dir: str, out_dir: str, checkpoint: str,
                      delay_minutes: int = 10, max_files_per_trigger=None):
    """Publishes each tick once, when no reading that must count can still fall into it.

    The watermark trails the newest ts by ``delay + 10`` minutes. A tick is complete when the
    watermark passes its end; readings for it that come later are at least that old and are dropped.
    """
    s = scored_stream(spark, scored_dir, max_files_per_trigger=max_files_per_trigger)
    ticks = tick_states(s.withWatermark("ts", f"{delay_minutes + TICK_MINUTES} minutes"))

    def sink(batch, epoch):
        logs.write_epoch(batch, f"{out_dir}/ticks", epoch)

    return (ticks.writeStream.outputMode("append").foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def close_ticks(spark: SparkSession, scored_dir: str, out_dir: str, delay_minutes: int = 10) -> None:
    """Ends the stream: publishes the open ticks whose end plus delay has passed, and counts late readings.

    Nothing has been dropped from an open tick, so it is computed from the scored table. If the
    stream goes on after all, the next call replaces these rows.
    """
    scored = logs.read_log(spark, scored_dir)
    published = logs.read_log(spark, f"{out_dir}/ticks")
    newest = scored.agg(F.max("ts")).first()[0]
    states = tick_states(scored if published is None else scored.join(
        broadcast_if_small(published.select(F.col("tick").alias("_tick"))),
        rd.ten_minute_tick("ts") == F.col("_tick"), "left_anti"))
    end = F.col("tick") + F.expr(f"INTERVAL {TICK_MINUTES + delay_minutes} MINUTES")
    states.where(end < F.lit(newest)).write.mode("overwrite").parquet(f"{out_dir}/last_ticks")
    total = tick_states(scored).select("tick", F.col("n").alias("arrived"))
    counted = published if published is not None else states.limit(0)
    counted.join(total, "tick").agg(F.coalesce(F.sum(F.col("arrived") - F.col("n")), F.lit(0)).alias("dropped_late")
                                    ).write.mode("overwrite").parquet(f"{out_dir}/metrics")


def published_ticks(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every published tick that holds a zone state."""
    last = spark.read.parquet(f"{out_dir}/last_ticks")
    ticks = logs.read_log(spark, f"{out_dir}/ticks")
    return (last if ticks is None else last.unionByName(ticks.drop("epoch"))).where(F.col("w").isNotNull())


def global_alert_stream(spark: SparkSession, scored_dir: str, out_dir: str, checkpoint: str,
                        max_files_per_trigger=None):
    """Global mode: the alert of the last-arriving anomalous reading without a zone, kept forever."""
    s = scored_stream(spark, scored_dir, max_files_per_trigger=max_files_per_trigger)
    last = s.where(F.col("zone_key").isNull() & F.col("is_anomaly")).groupBy().agg(
        F.max_by(F.struct("reading_id", "ts", "station_lat", "station_lon", "is_anomaly", "zone", "zone_key"),
                 F.struct("arrived_at", "reading_id")).alias("a"))
    # Only the last anomaly gets its texts.
    out = rd.alert_records(last.select("a.*")).select(
        F.lit(None).cast("timestamp").alias("tick"), "active", "ts", "location", "narrative", "urgency", "threat", "zone",
        "zone_key")

    def sink(batch, epoch):
        logs.write_epoch(batch.where(F.col("active").isNotNull()), out_dir, epoch)

    return (out.writeStream.outputMode("complete").foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
