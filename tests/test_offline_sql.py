"""Offline jobs against the SQL that states their result on the sf0.01 tables."""

import pytest

from tests.frames import assert_same_rows
from tidemark.plans import offline

CASES = [
    (offline.observations, offline.BUILD_OBSERVATIONS_SQL, ["btl_cnt"]),
    (offline.global_baselines, offline.BUILD_GLOBAL_BASELINES_SQL, ["month"]),
    (offline.zone_baselines, offline.BUILD_ZONE_BASELINES_SQL, ["zone_key", "month"]),
    (offline.station_means, offline.STATION_MEANS_SQL, None),
    (offline.zone_box_membership, offline.ZONE_BOX_MEMBERSHIP_SQL, None),
    (offline.nearest_zone, offline.NEAREST_ZONE_ASSIGNMENT_SQL, ["btl_cnt"]),
    (offline.zone_history, offline.BUILD_ZONE_HISTORY_SQL, ["zone_key", "year", "month"]),
    (offline.history_year_range, offline.HISTORY_YEAR_RANGE_SQL, None),
    (offline.climate_trend, offline.CLIMATE_TREND_SQL, ["zone_key", "month"]),
    (offline.zone_anomaly_calendar, offline.ZONE_ANOMALY_CALENDAR_SQL, ["zone_key", "year", "month"]),
    (offline.score_survey_observations, offline.SCORE_SURVEY_OBSERVATIONS_SQL, ["btl_cnt"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_offline_matches_sql(spark, sf_dir, duck, job, sql, keys):
    assert_same_rows(job(spark, sf_dir), duck, sql, keys=keys)


def test_training_tables_match_sql(spark, sf_dir, duck):
    from tidemark.plans import models
    for job, sql, keys in [(models.training_features, models.TRAINING_FEATURES_SQL, ["btl_cnt"]),
                           (models.zone_training_features, models.ZONE_TRAINING_FEATURES_SQL, ["zone_key", "btl_cnt"]),
                           (models.normal_core, models.NORMAL_CORE_SQL, ["btl_cnt"]),
                           (models.normal_core_by_zone, models.NORMAL_CORE_BY_ZONE_SQL, ["zone_key", "btl_cnt"])]:
        assert_same_rows(job(spark, sf_dir), duck, sql, keys=keys)
