"""Spoken-alert stream: a narrative equal to the previous one of its zone is not spoken again.

Each micro-batch is compared as in the batch job, after the narrative that each zone (or no zone) spoke
of last. These last narratives are stored with every batch, one row per zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import alert_texts as at
from tidemark.sources import logs
from tidemark.sources.tables import SCHEMAS

SPOKEN, LAST = "spoken", "last"
# Sorts the carried narratives before every alert of a batch.
BEFORE_ALL = "0001-01-02 00:00:00"


def spoken_alert_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                        max_files_per_trigger=None):
    """Writes the alerts to speak to the log SPOKEN below ``out_dir``, and each zone's last one to LAST."""
    r = spark.readStream.schema(SCHEMAS["alert_texts"])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)

    def store(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        if logs.read_manifest(session, out_dir, epoch) is not None:
            return  # stored before a failure
        rows = batch.where(F.col("narrative").isNotNull()).withColumn("carried", F.lit(False))
        if logs.read_manifest(session, out_dir, epoch - 1) is not None:
            last = session.read.schema("zone_key string, alert_id long, raised_at timestamp, narrative string").parquet(
                f"{out_dir}/{LAST}/epoch={epoch - 1}")
            rows = rows.unionByName(last.withColumns(
                {"raised_at": F.lit(BEFORE_ALL).cast("timestamp"), "carried": F.lit(True)}))
        rows = rows.persist()
        try:
            spoken = at.changed_narratives(rows).where(~F.col("carried"))
            logs.write_epoch(spoken.select(*at.SPOKEN_COLUMNS), f"{out_dir}/{SPOKEN}", epoch)
            newest = rows.groupBy("zone_key").agg(F.max_by(F.struct("alert_id", "raised_at", "narrative"),
                                                           F.struct("raised_at", "alert_id")).alias("r"))
            logs.write_epoch(newest.select("zone_key", "r.*"), f"{out_dir}/{LAST}", epoch)
            logs.commit(session, out_dir, epoch, {SPOKEN: {}})
        finally:
            rows.unpersist()

    return (r.parquet(source).writeStream.foreachBatch(store)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
