"""Series jobs against the SQL that states their result on the sf0.01 tables."""

import pytest

from tests.frames import assert_same_rows
from tidemark.plans import series

CASES = [
    (series.time_grid_union, series.TIME_GRID_UNION_SQL, ["station_id", "ts"]),
    (series.resample_interpolate, series.RESAMPLE_INTERPOLATE_SQL, ["station_id", "ts"]),
    (series.hourly_series, series.BUILD_HOURLY_SERIES_SQL, ["ts"]),
    (series.series_csv_roundtrip, series.BUILD_HOURLY_SERIES_SQL, ["ts"]),
    (series.stress_index, series.STRESS_INDEX_SQL, ["zone_key", "ts", "station_lat", "station_lon"]),
    (series.top_stress, series.TOP_STRESS_SQL, ["zone_key", "time_rank"]),
    (series.peak_event_window, series.PEAK_EVENT_WINDOW_SQL, ["zone_key", "ts", "station_lat", "station_lon"]),
    (series.shared_timeline, series.SHARED_TIMELINE_SQL, ["zone_key", "i"]),
    (series.event_extremes, series.EVENT_EXTREMES_SQL, ["zone_key"]),
    (series.pulse_overlay, series.PULSE_OVERLAY_SQL, ["zone_key", "ts"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_series_matches_sql(spark, sf_dir, duck, job, sql, keys):
    assert_same_rows(job(spark, sf_dir), duck, sql, keys=keys)
