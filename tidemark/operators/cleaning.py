"""Raw survey export -> observation table.

A cast is one station visit; each of its bottles is a sample at one depth. The export repeats
some cast ids: the first line in file order wins. Samples are left-joined to their cast, the
event time is parsed from month/day/year text, oxygen and pH fall back to their second column,
and only shallow samples with a time, a temperature and a salinity are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import nan_to_null, precise_avg

# month/day/year with one- or two-digit fields and a four-digit year, then h:m:s, up to the very end:
# "$" would also match before a final line feed.
_STAMP = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})\z"

OBSERVATION_COLUMNS = ["btl_cnt", "cast_id", "station_id", "ts", "month", "depth_m", "temp_c",
                       "salinity", "dissolved_oxygen", "ph", "station_lat", "station_lon"]


def parse_cast_time(date_col, time_col):
    """``M/D/YYYY`` and ``H:M:S`` text -> TIMESTAMP_NTZ; a missing time is midnight.

    Any other text (ISO dates, padding, missing seconds, impossible dates) gives NULL: the text is
    matched against an anchored pattern and the fields are range-checked before
    ``try_make_timestamp_ntz`` rejects calendar-impossible days.
    """
    text = F.concat(date_col, F.lit(" "), F.coalesce(time_col, F.lit("00:00:00")))
    fields = F.when(text.rlike(_STAMP), F.split(text, "[/ :]").try_cast("array<int>"))

    def stamp(f):
        month, day, year, hour, minute, second = [f[i] for i in range(6)]
        valid = month.between(1, 12) & day.between(1, 31) & hour.between(0, 23) \
            & minute.between(0, 59) & second.between(0, 59)
        return F.when(valid, F.try_make_timestamp_ntz(year, month, day, hour, minute, second.cast("decimal(8,6)")))

    # As the argument of a function, the fields are taken from the text once, not at each of their uses.
    return F.transform(F.array(fields), stamp)[0]


def first_cast_lines(casts: DataFrame) -> DataFrame:
    """One row per cast id: the line with the smallest ``line_no`` (the first in file order).

    ``row_number() == 1`` lets Spark insert a partial group limit before the shuffle, so repeated
    ids are reduced map-side; the output stays hash-partitioned by ``cast_id`` for the join.
    """
    w = Window.partitionBy("cast_id").orderBy("line_no")
    return (casts.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def clean_observations(samples: DataFrame, casts: DataFrame, max_depth: float = 200.0,
                       oxygen_factor: float = 1.0) -> DataFrame:
    """Samples joined to their first cast line, cleaned to the 12 observation columns.

    ``oxygen_factor`` converts the second oxygen column (umol/kg) when it fills a gap; the default
    of 1 keeps the stored values unconverted, as the survey baselines expect.
    """
    c = first_cast_lines(casts).select(
        "cast_id",
        parse_cast_time(F.col("cast_date"), F.col("cast_time")).alias("ts"),
        F.col("month").alias("cast_month"),
        nan_to_null("lat_dec").alias("station_lat"),
        nan_to_null("lon_dec").alias("station_lon"))
    s = samples.select(
        "btl_cnt", "cast_id", "station_id",
        nan_to_null("depth_m").alias("depth_m"),
        nan_to_null("t_degc").alias("temp_c"),
        nan_to_null("salnty").alias("salinity"),
        F.coalesce(nan_to_null("o2ml_l"),
                   nan_to_null("oxy_umol_kg") * F.lit(float(oxygen_factor))).alias("dissolved_oxygen"),
        F.coalesce(nan_to_null("ph1"), nan_to_null("ph2")).alias("ph"))
    # Filters on sample columns are applied before the join; the null-rejecting filter on ts
    # turns the left join into an inner join.
    s = s.where((F.col("depth_m") < max_depth) & F.col("temp_c").isNotNull()
                & F.col("salinity").isNotNull())
    joined = s.join(c, "cast_id", "left").where(F.col("ts").isNotNull())
    return joined.select(
        "btl_cnt", "cast_id", "station_id", "ts",
        F.coalesce(F.col("cast_month"), F.month("ts")).cast("int").alias("month"),
        "depth_m", "temp_c", "salinity", "dissolved_oxygen", "ph", "station_lat", "station_lon")


def region_filter(obs: DataFrame, lat=(27.0, 38.0), lon=(-125.0, -115.0)) -> DataFrame:
    """Inclusive latitude/longitude box; NULL positions fail."""
    return obs.where(F.col("station_lat").between(*lat) & F.col("station_lon").between(*lon))


def oxygen_filter(obs: DataFrame, lo: float = 0.0, hi: float = 15.0) -> DataFrame:
    """Inclusive oxygen range; NULL fails."""
    return obs.where(F.col("dissolved_oxygen").between(lo, hi))


def event_window(df: DataFrame, start, end, ts: str = "ts") -> DataFrame:
    """Inclusive time range on ``ts``."""
    return df.where(F.col(ts).between(F.lit(start).cast("timestamp_ntz"),
                                      F.lit(end).cast("timestamp_ntz")))


def station_means(obs: DataFrame, keys=("ts", "station_lat", "station_lon"),
                  with_count: bool = True) -> DataFrame:
    """Collapse depths: mean of each measure per time and position (rows with a NULL key drop)."""
    keys = list(keys)
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    aggs = [precise_avg("temp_c").alias("temp_c"), precise_avg("salinity").alias("salinity"),
            precise_avg("dissolved_oxygen").alias("dissolved_oxygen")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n_rows"))
    return obs.where(cond).groupBy(*keys).agg(*aggs)
