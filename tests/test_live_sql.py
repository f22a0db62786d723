"""Serving jobs against the SQL that states their result on the sf0.01 tables."""

import pytest

from tests.frames import assert_same_rows
from tidemark.plans import live

CASES = [
    (live.score_readings, live.SCORE_READINGS_SQL, ["reading_id"]),
    (live.score_zone_readings, live.SCORE_ZONE_READINGS_SQL, ["reading_id"]),
    (live.alert_records, live.ALERT_RECORDS_SQL, ["reading_id"]),
    (live.anomaly_episodes, live.ANOMALY_EPISODES_SQL, ["first_reading_id"]),
    (live.worst_zone_per_tick, live.WORST_ZONE_PER_TICK_SQL, ["tick"]),
    (live.zone_tick_align, live.ZONE_TICK_ALIGN_SQL, ["tick_index", "zone_key"]),
    (live.daily_zone_summary, live.DAILY_ZONE_SUMMARY_SQL, None),
    (live.readings_log, live.READINGS_LOG_SQL, ["seq"]),
    (live.recent_history, live.RECENT_HISTORY_SQL, ["rank"]),
    (live.trigger_alert, live.TRIGGER_ALERT_SQL, None),
    (live.alert_dispatch_report, live.ALERT_DISPATCH_REPORT_SQL, None),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_live_matches_sql(spark, sf_dir, duck, job, sql, keys):
    assert_same_rows(job(spark, sf_dir), duck, sql, keys=keys)
