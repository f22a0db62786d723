"""What live scoring loads: built in one run, published as one set, and loaded even when a store is down."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.scoring import BASELINE_DEFAULTS
from tidemark.operators import readings as rd
from tidemark.operators.baselines import months
from tidemark.operators.telemetry import NOMINAL_TEMP
from tidemark.plans import devices, models, offline, series, store
from tidemark.session import new_run_dir
from tidemark.sources import logs

# The column that names an artifact's zones; the other artifacts have none.
ZONE_COLUMNS = {"build_zone_baselines": "zone_key", "pulse_overlay": "zone_key", "build_zone_history": "zone_key",
                "train_zone_forests": "model_key"}
# The default replay: one reading every two minutes at one station.
REPLAY_ROWS, REPLAY_START, REPLAY_POSITION = 60, "2024-04-01 09:00:00", (34.0, -120.0)


def _build_artifacts(spark: SparkSession, data_dir: str, place: str) -> dict[str, DataFrame]:
    """Writes every artifact below ``place`` and returns them as stored. Models keep their trees in ``nodes``."""
    built = {
        "build_observations": offline.build_observations(spark, data_dir, f"{place}/build_observations"),
        "build_zone_history": offline.build_zone_history(spark, data_dir, f"{place}/build_zone_history"),
        "train_global_forest": models.train_global_forest(spark, data_dir, f"{place}/train_global_forest"),
        "train_zone_forests": models.train_zone_forests(spark, data_dir, f"{place}/train_zone_forests")}
    small = {
        "build_global_baselines": offline.global_baselines, "build_hourly_series": series.hourly_series,
        "build_zone_baselines": offline.zone_baselines, "pulse_overlay": series.pulse_overlay,
        "build_point_cloud": devices.build_point_cloud}
    for name, job in small.items():
        job(spark, data_dir).write.mode("error").parquet(f"{place}/{name}")
        built[name] = spark.read.parquet(f"{place}/{name}")
    return built


def published_set(spark: SparkSession, publish_dir: str) -> DataFrame | None:
    """The set in force: each artifact with its path, rows and zones."""
    sets = logs.read_log(spark, publish_dir + "/sets")
    return None if sets is None else sets.join(F.broadcast(sets.agg(F.max("epoch").alias("epoch"))), "epoch")


def rebuild_serving_data(spark: SparkSession, data_dir: str, publish_dir: str | None = None) -> DataFrame:
    """Builds everything that live scoring, the history view and the 3D view load, and publishes it as one set.

    A run writes to its own folder. Only when all artifacts are complete does it list them as the new
    set, in a single file; until then, and if anything fails, the set before stays in force.
    """
    publish_dir = publish_dir or new_run_dir(spark, "serving")
    before = store.input_state(spark, data_dir)
    place = new_run_dir(spark, "serving-set")
    found = []
    for name, df in _build_artifacts(spark, data_dir, place).items():
        zones = F.count_distinct(ZONE_COLUMNS[name]) if name in ZONE_COLUMNS else F.lit(None).cast("long")
        found.append((name, f"{place}/{name}", *df.agg(F.count(F.lit(1)), zones).first()))
    if store.input_state(spark, data_dir) != before:
        raise RuntimeError("the input tables changed during the run; nothing was published")
    current = published_set(spark, publish_dir)
    number = 0 if current is None else current.first().epoch + 1
    rows = spark.createDataFrame(found, "artifact string, path string, n_rows long, n_zones long")
    logs.write_epoch(rows.coalesce(1), publish_dir + "/sets", number)
    return published_set(spark, publish_dir).select("artifact", "n_rows", "n_zones")


def default_baselines(spark: SparkSession) -> DataFrame:
    """The built-in 12-month baseline used when no stored one can be read."""
    cols = []
    for prefix, (mean, std) in BASELINE_DEFAULTS.items():
        cols += [F.lit(mean).alias(f"{prefix}_mean"), F.lit(std).alias(f"{prefix}_std")]
    none = F.lit(None).cast("double")
    return months(spark).select("month", *cols, none.alias("ph_mean"), none.alias("ph_std"))


def default_replay(spark: SparkSession) -> DataFrame:
    """Calm water at one station, for a service without any stored replay."""
    ts = F.lit(REPLAY_START).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), (F.col("id") * 2).cast("int"))
    return spark.range(REPLAY_ROWS).select(
        ts.alias("ts"), F.lit(NOMINAL_TEMP).alias("temp_c"), F.lit(BASELINE_DEFAULTS["sal"][0]).alias("salinity"),
        F.lit(BASELINE_DEFAULTS["oxygen"][0]).alias("dissolved_oxygen"),
        F.lit(REPLAY_POSITION[0]).alias("station_lat"), F.lit(REPLAY_POSITION[1]).alias("station_lon"))


def load_with_fallback(candidates) -> tuple[DataFrame | None, str | None, int, str | None]:
    """Tries ``(source, loader)`` pairs in order; the first loader that gives readable rows wins.

    Returns the rows, their source, their number, and the last error met on the way.
    """
    last_error = None
    for source, loader in candidates:
        try:
            df = loader()
            n = df.count()
            if n:
                return df, source, n, last_error
            last_error = f"{source}: no rows"
        except Exception as exc:  # whatever a source fails with, the next one is tried
            last_error = f"{source}: {type(exc).__name__}: {(str(exc).splitlines() or [''])[0][:200]}"
    return None, None, 0, last_error


# The resources of live scoring and, where there is one, their default. The rule scorer stands in for
# a model: a row without trees.
RULE_MODEL = "rule"
DEFAULTS = {
    "baselines": default_baselines, "replay": default_replay,
    "model": lambda spark: spark.range(1).select(F.lit(RULE_MODEL).alias("model_key")),
    "zone_baselines": None, "zone_replays": None, "zone_models": None}
MODELS = ("model", "zone_models")


def save_resources(spark: SparkSession, data_dir: str, place: str) -> None:
    """Writes all six resources of live scoring below ``place``."""
    tables = {"baselines": offline.global_baselines, "replay": series.hourly_series,
              "zone_baselines": offline.zone_baselines, "zone_replays": series.pulse_overlay}
    for name, job in tables.items():
        job(spark, data_dir).write.mode("error").parquet(f"{place}/{name}")
    for name, job in (("model", models.global_model), ("zone_models", models.zone_models)):
        nodes, meta = job(spark, data_dir)
        nodes.write.mode("error").parquet(f"{place}/{name}_nodes")
        meta.write.mode("error").parquet(f"{place}/{name}")


@dataclass
class Resources:
    """Loaded resources by name (None: unavailable), the trees of the models, and where each came from."""

    tables: dict[str, DataFrame | None]
    nodes: dict[str, DataFrame]
    report: list[tuple]

    @property
    def zone_mode(self) -> bool:
        """Whether readings can be scored by zone."""
        return all(self.tables[name] is not None for name in DEFAULTS if name.startswith("zone_"))

    def score(self, readings: DataFrame) -> DataFrame:
        """Scores readings with what could be loaded: by zone or globally, by forests or by the rule."""
        usable = [name for name in MODELS if name in self.nodes and (self.zone_mode or name == "model")]
        scorer = None
        if "model" in usable:
            nodes, meta = self.nodes["model"], self.tables["model"]
            if "zone_models" in usable:
                nodes, meta = nodes.unionByName(self.nodes["zone_models"]), meta.unionByName(self.tables["zone_models"])
            scorer = models.scorer_of(readings.sparkSession, nodes, meta)
        if self.zone_mode:
            return rd.score_by_zone(readings, self.tables["zone_baselines"], self.tables["baselines"], scorer)
        scored = rd.score_global(readings, self.tables["baselines"])
        return scored if scorer is None else scorer(scored)


def load_resources(spark: SparkSession, places: dict[str, str]) -> Resources:
    """Loads each resource from the first of ``places`` (name -> address) that works, else its default."""
    loaded = Resources({}, {}, [])
    for name, default in DEFAULTS.items():
        def read(place, name=name):
            if name in MODELS:
                loaded.nodes[name] = spark.read.parquet(f"{place}/{name}_nodes")
            return spark.read.parquet(f"{place}/{name}")

        candidates = [(source, partial(read, place)) for source, place in places.items()]
        if default is not None:
            candidates.append(("default", partial(default, spark)))
        df, source, n, error = load_with_fallback(candidates)
        if source not in places:
            loaded.nodes.pop(name, None)
        loaded.tables[name] = df
        loaded.report.append((name, source or "unavailable", n, error))
    return loaded
